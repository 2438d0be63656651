WITH cells AS {{bronze_cells}},
filled AS (
    SELECT file_id, position, count(*) AS cells, count(whole) AS wholes, count(number) AS numbers
    FROM cells
    WHERE line_no <> 1 AND NOT is_blank AND cell <> ''
    GROUP BY ALL
)
SELECT
    file_id,
    (position - 1)::INTEGER AS position,
    coalesce(nullif(replace(cell, chr(65279), ''), ''), '_c' || (position - 1)) AS column_name,
    CASE filled.cells WHEN wholes THEN 'int' WHEN numbers THEN 'double' ELSE 'string' END AS inferred_type,
    coalesce(filled.cells, 0) AS filled_cells
FROM cells LEFT JOIN filled USING (file_id, position)
WHERE line_no = 1 AND NOT is_blank
