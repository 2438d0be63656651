WITH days AS (
    SELECT
        station_id, hour_start::DATE AS date, count(*)::INTEGER AS hours_covered,
        sum(avg_ghi) / 1000 AS ghi_kwh, sum(avg_dni) / 1000 AS dni_kwh, sum(avg_dhi) / 1000 AS dhi_kwh
    FROM {{hourly_resample}}
    GROUP BY ALL
)
SELECT
    *,
    avg(ghi_kwh) FILTER (hours_covered = 24)
        OVER (PARTITION BY station_id ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING) AS ghi_kwh_7d
FROM days
