SELECT
    site_id, month, count(*) AS rows, avg(ghi) AS avg_ghi, avg(temperature) AS avg_temperature,
    avg(relative_humidity) AS avg_relative_humidity, avg(wind_speed) AS avg_wind_speed,
    (row_number() OVER (PARTITION BY site_id ORDER BY avg(ghi) DESC, month))::INTEGER AS ghi_rank
FROM {{daylight_readings}}
GROUP BY site_id, month
