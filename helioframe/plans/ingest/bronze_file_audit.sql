WITH lines AS (
    SELECT
        file_id, line_no, is_blank,
        count(*) AS width,
        count(*) FILTER (
            cell <> '' AND NOT is_blank
            AND CASE WHEN position <= 5 THEN whole IS NULL WHEN position <= 18 THEN number IS NULL END
        ) AS bad_cells
    FROM {{bronze_cells}}
    WHERE line_no <> 1
    GROUP BY ALL
),
records AS (SELECT * FROM {{bronze_records}} WHERE binding = 'position')
SELECT
    file_id, station_id,
    count(*) FILTER (NOT is_blank) AS data_lines,
    count(*) FILTER (is_blank) AS blank_lines,
    count(*) FILTER (NOT is_blank AND width < 18) AS short_lines,
    count(*) FILTER (width > 19) AS long_lines,
    coalesce(sum(bad_cells), 0)::BIGINT AS bad_cells,
    count(*) FILTER (is_kept) AS kept_rows
FROM bronze_files LEFT JOIN lines USING (file_id) LEFT JOIN records USING (file_id, line_no)
GROUP BY ALL
