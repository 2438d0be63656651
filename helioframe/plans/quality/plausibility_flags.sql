WITH readings AS (
    SELECT DISTINCT
        *,
        dhi + dni * cos(radians(CASE WHEN isinf(solar_zenith_angle) THEN 'NaN' ELSE solar_zenith_angle END)) AS expected
    FROM {{prepared_readings}}
),
checks AS (
    SELECT
        reading_id, station_id, timestamp,
        temperature NOT BETWEEN -60 AND 60 AS temperature,
        relative_humidity NOT BETWEEN 0 AND 100 AS relative_humidity,
        surface_albedo NOT BETWEEN 0 AND 1 AS surface_albedo,
        pressure NOT BETWEEN 500 AND 1100 AS pressure,
        wind_speed NOT BETWEEN 0 AND 75 AS wind_speed,
        dew_point > readings.temperature AS dew_point,
        solar_zenith_angle < 75 AND expected > 50 AND abs(ghi - expected) > 0.08 * expected AS closure
    FROM readings
)
SELECT reading_id, rule, station_id, timestamp
FROM checks
UNPIVOT (is_broken FOR rule IN (COLUMNS(* EXCLUDE (reading_id, station_id, timestamp))))
WHERE is_broken
