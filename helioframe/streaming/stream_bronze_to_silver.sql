SELECT * EXCLUDE (binding, line_no, is_kept)
FROM {{bronze_records}}
WHERE binding = 'position' AND is_kept
