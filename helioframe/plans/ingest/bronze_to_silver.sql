SELECT * EXCLUDE (binding, file_id, line_no, is_kept)
FROM {{bronze_records}}
WHERE binding = 'position' AND is_kept
