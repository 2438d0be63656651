WITH cells AS {{bronze_cells}},
named AS (
    SELECT
        file_id,
        coalesce(nullif(lower(replace(replace(cell, chr(65279), ''), ' ', '_')), ''), '_c' || (position - 1)) AS name,
        min(position) AS position
    FROM cells
    WHERE line_no = 1 AND NOT is_blank
    GROUP BY ALL
),
extras AS (FROM named WHERE name <> 'unnamed:_18' AND name NOT IN (SELECT field FROM {{layout_fields}})),
filled AS (FROM cells WHERE line_no <> 1 AND NOT is_blank AND cell <> ''),
types AS (
    SELECT
        name,
        CASE count(cell) WHEN 0 THEN 'string' WHEN count(whole) THEN 'int' WHEN count(number) THEN 'double'
            ELSE 'string'
        END AS column_type
    FROM extras LEFT JOIN filled USING (file_id, position)
    GROUP BY name
)
SELECT
    file_id, timestamp, ghi, name AS column_name, column_type,
    CASE WHEN column_type <> 'string' THEN number END AS number_value,
    CASE WHEN column_type = 'string' THEN cell END AS text_value
FROM {{bronze_records}}
    LEFT JOIN extras USING (file_id)
    LEFT JOIN types USING (name)
    LEFT JOIN filled USING (file_id, line_no, position)
WHERE binding = 'header' AND is_kept
