SELECT records.* EXCLUDE (binding, line_no, timestamp, is_kept), nullif(cell, '') AS filler
FROM {{bronze_records}} AS records
LEFT JOIN (SELECT * FROM {{bronze_cells}} WHERE position = 19) USING (file_id, line_no)
WHERE binding = 'position'
