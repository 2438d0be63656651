SELECT humidity_band, avg(ghi) AS avg_ghi, avg(temperature) AS avg_temperature, count(*) AS rows
FROM {{daylight_readings}}
GROUP BY humidity_band
ORDER BY humidity_band
