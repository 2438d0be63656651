WITH zoned AS (
    SELECT readings.*, coalesce(nullif(lower(trim(climate_zone, ' ')), ''), 'unknown') AS climate_zone
    FROM {{daylight_readings}} AS readings LEFT JOIN solar_sites USING (site_id)
)
SELECT
    CASE grouping(climate_zone, site_id, year, month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'site' WHEN 7 THEN 'zone' ELSE 'all'
    END AS level,
    climate_zone, site_id, year, month, count(*) AS rows,
    avg(ghi) AS avg_ghi, avg(dni) AS avg_dni, avg(dhi) AS avg_dhi, avg(temperature) AS avg_temperature
FROM zoned
GROUP BY ROLLUP (climate_zone, site_id, year, month)
HAVING count(*) > 0
