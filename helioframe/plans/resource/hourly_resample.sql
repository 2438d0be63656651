SELECT
    station_id, date_trunc('hour', timestamp) AS hour_start, count(*) AS readings, max(ghi) AS max_ghi,
    avg(ghi) AS avg_ghi, avg(dni) AS avg_dni, avg(dhi) AS avg_dhi, avg(temperature) AS avg_temperature,
    avg(relative_humidity) AS avg_relative_humidity, avg(wind_speed) AS avg_wind_speed
FROM {{current_readings}}
GROUP BY ALL
