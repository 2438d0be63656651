WITH series AS (
    SELECT measure, list(ghi) AS xs, list(value) AS ys
    FROM {{prepared_readings}}
    UNPIVOT (value FOR measure IN (temperature, relative_humidity, solar_zenith_angle, wind_speed))
    GROUP BY measure
)
SELECT
    max(correlation) FILTER (measure = 'temperature') AS corr_ghi_temperature,
    max(correlation) FILTER (measure = 'relative_humidity') AS corr_ghi_relative_humidity,
    max(correlation) FILTER (measure = 'solar_zenith_angle') AS corr_ghi_solar_zenith_angle,
    max(correlation) FILTER (measure = 'wind_speed') AS corr_ghi_wind_speed
FROM (SELECT measure, {{pearson}} AS correlation FROM series)
