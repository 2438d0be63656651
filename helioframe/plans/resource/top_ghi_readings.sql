SELECT
    site_id, year,
    (row_number() OVER (PARTITION BY site_id, year ORDER BY ghi DESC, timestamp, reading_id))::INTEGER AS ghi_rank,
    reading_id, station_id, timestamp, ghi, temperature, relative_humidity, solar_zenith_angle, wind_speed
FROM (SELECT DISTINCT * FROM {{daylight_readings}})
QUALIFY ghi_rank <= 10
