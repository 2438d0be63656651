-- Every cell of every archived line, with its value as a whole number and as a decimal number.
WITH written AS (
    SELECT
        file_id, line_no, trim(line_text, ' ') = '' AS is_blank,
        unnest(cells) AS text, generate_subscripts(cells, 1) AS position
    FROM (
        SELECT *, regexp_extract_all(line_text || ',', '(\x{FEFF}?"(?:[^"]|"")*"|[^,]*),', 1) AS cells
        FROM bronze_lines
    )
),
unquoted AS (
    SELECT
        * EXCLUDE (text),
        CASE WHEN regexp_full_match(text, '\x{FEFF}?"(?:[^"]|"")*"')
            THEN replace(regexp_extract(text, '"(.*)"', 1), '""', '"')
            ELSE text
        END AS cell
    FROM written
)
SELECT
    *,
    CASE WHEN regexp_full_match(cell, '[+-]?[0-9]+') THEN TRY_CAST(cell AS INTEGER) END AS whole,
    CASE WHEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *|NaN|-?Inf')
        THEN TRY_CAST(cell AS DOUBLE)
    END AS number
FROM unquoted
