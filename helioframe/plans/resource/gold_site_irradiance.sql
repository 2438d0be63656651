WITH stations AS (
    SELECT site_id, date_trunc('hour', timestamp) AS hour_start, avg(ghi) AS ghi, avg(dni) AS dni, avg(dhi) AS dhi
    FROM {{current_readings}}
    WHERE isfinite(ghi) AND isfinite(dni) AND isfinite(dhi)
    GROUP BY site_id, station_id, hour_start
),
measured AS (
    SELECT site_id, hour_start, count(*) AS stations, median(ghi) AS ghi, median(dni) AS dni, median(dhi) AS dhi
    FROM stations
    GROUP BY ALL
),
hours AS (
    SELECT site_id, unnest(range(opening, opening + INTERVAL 1 MONTH, INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT site_id, date_trunc('month', hour_start)::TIMESTAMP AS opening FROM measured)
)
SELECT
    site_id, hour_start, coalesce(measured.stations, 0) AS stations,
    CASE
        WHEN measured.stations > 0 THEN 'measured'
        WHEN count(ghi) OVER like_hours > 0 THEN 'filled'
        ELSE 'missing'
    END AS source,
    coalesce(ghi, avg(ghi) OVER like_hours) AS ghi,
    coalesce(dni, avg(dni) OVER like_hours) AS dni,
    coalesce(dhi, avg(dhi) OVER like_hours) AS dhi
FROM hours LEFT JOIN measured USING (site_id, hour_start)
WINDOW like_hours AS (PARTITION BY site_id, month(hour_start), hour(hour_start))
