WITH contents AS (
    SELECT file_id, list((line_no, line_text) ORDER BY line_no) AS content FROM bronze_lines GROUP BY ALL
),
files AS (
    SELECT
        file_id, station_id,
        row_number() OVER (PARTITION BY station_id, content ORDER BY received_at, file_id) = 1 AS is_loaded
    FROM bronze_files LEFT JOIN contents USING (file_id)
)
SELECT
    files.file_id, station_id,
    CASE WHEN is_loaded THEN 'loaded' ELSE 'skipped' END AS status,
    count(timestamp) AS silver_rows,
    min(timestamp) AS first_timestamp,
    max(timestamp) AS last_timestamp
FROM files
LEFT JOIN {{bronze_records}} AS records
    ON records.file_id = files.file_id AND is_loaded AND binding = 'position' AND is_kept
GROUP BY ALL
