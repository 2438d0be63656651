WITH layout AS (SELECT position, header, replace(header, ' ', '_') AS label FROM {{layout_fields}}),
names AS (
    SELECT
        file_id, position,
        starts_with(line_text, chr(65279)) AS had_bom,
        CASE WHEN had_bom AND position = 1 THEN replace(cell, chr(65279), '') ELSE cell END AS name,
        count(*) OVER (PARTITION BY file_id) AS width
    FROM {{bronze_cells}} JOIN bronze_lines USING (file_id, line_no)
    WHERE line_no = 1
),
tidied AS (
    SELECT
        file_id, had_bom,
        list(coalesce(label, name) ORDER BY names.position)
            FILTER (name <> 'Unnamed: 18' AND NOT (name = '' AND names.position = 19 AND width = 19)) AS kept
    FROM names LEFT JOIN layout ON name = header
    GROUP BY ALL
)
SELECT
    file_id, had_bom,
    coalesce(array_to_string(kept, ','), '') AS column_names,
    kept IS NOT DISTINCT FROM (SELECT list(label ORDER BY position) FROM layout) AS matches_layout
FROM tidied
