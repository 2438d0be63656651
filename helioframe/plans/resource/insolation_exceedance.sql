WITH sites AS (
    SELECT station_id, timestamp::DATE AS date, min(site_id) AS site_id FROM {{current_readings}} GROUP BY ALL
)
SELECT
    site_id, month(date)::INTEGER AS month, count(*) AS station_days, avg(ghi_kwh) AS mean_kwh,
    quantile_cont(ghi_kwh, 0.5) AS p50_kwh, quantile_cont(ghi_kwh, 0.1) AS p90_kwh
FROM {{daily_insolation}} JOIN sites USING (station_id, date)
WHERE hours_covered = 24
GROUP BY ALL
