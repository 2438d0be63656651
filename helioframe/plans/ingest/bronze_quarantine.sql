SELECT
    file_id, line_no,
    CASE
        WHEN list_count([year, month, day, hour, minute]) < 5 THEN 'missing_time'
        WHEN timestamp IS NULL THEN 'impossible_time'
        WHEN list_count([ghi, dni, dhi]) < 3 THEN 'missing_irradiance'
        ELSE 'negative_irradiance'
    END AS reason,
    line_text
FROM {{bronze_records}} JOIN bronze_lines USING (file_id, line_no)
WHERE binding = 'position' AND NOT is_kept
