SELECT
    station_id, timestamp,
    count(*) AS rows,
    count(DISTINCT reading_id) AS messages,
    count(DISTINCT [
        temperature, clearsky_dhi, clearsky_dni, clearsky_ghi, dew_point, dhi, dni, ghi, relative_humidity,
        solar_zenith_angle, surface_albedo, pressure, wind_speed
    ]) AS versions,
    min(ghi) AS min_ghi,
    max(ghi) AS max_ghi
FROM {{prepared_readings}}
GROUP BY ALL
HAVING count(*) > 1
