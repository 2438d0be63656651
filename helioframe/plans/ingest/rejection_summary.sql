WITH outcomes AS (
    SELECT
        site_id,
        date_trunc('month', received_at)::DATE AS arrival_month,
        CASE
            WHEN list_count([year, month, day, hour, minute]) < 5 THEN 'missing_time'
            WHEN timestamp IS NULL THEN 'impossible_time'
            WHEN list_count([ghi, dni, dhi]) < 3 THEN 'missing_irradiance'
            WHEN least(ghi, dni, dhi) < 0 THEN 'negative_irradiance'
            WHEN ghi = 0 THEN 'night'
            ELSE 'daylight'
        END AS outcome
    FROM {{raw_readings}}
)
SELECT
    site_id, arrival_month,
    count(*) AS raw_rows,
    count(*) FILTER (outcome = 'missing_time') AS missing_time,
    count(*) FILTER (outcome = 'impossible_time') AS impossible_time,
    count(*) FILTER (outcome = 'missing_irradiance') AS missing_irradiance,
    count(*) FILTER (outcome = 'negative_irradiance') AS negative_irradiance,
    count(*) FILTER (outcome = 'night') AS night_rows,
    count(*) FILTER (outcome = 'daylight') AS daylight_rows,
    count(*) FILTER (outcome IN ('night', 'daylight')) AS rows_processed
FROM outcomes
GROUP BY ALL
