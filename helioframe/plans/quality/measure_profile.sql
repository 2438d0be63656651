WITH long AS (
    SELECT site_id, measure, value, CASE WHEN isfinite(value) THEN value END AS finite
    FROM {{prepared_readings}}
    UNPIVOT INCLUDE NULLS (value FOR measure IN (
        temperature, clearsky_dhi, clearsky_dni, clearsky_ghi, dew_point, dhi, dni, ghi, relative_humidity,
        solar_zenith_angle, surface_albedo, pressure, wind_speed
    ))
)
SELECT
    site_id, measure,
    count(*) FILTER (value IS NULL) AS null_rows,
    count(*) FILTER (NOT isfinite(value)) AS nonfinite_rows,
    count(finite) AS finite_rows,
    count(DISTINCT finite) AS distinct_values,
    min(finite) AS min_value,
    max(finite) AS max_value,
    avg(finite) AS mean_value,
    stddev_samp(finite) AS stddev_value
FROM long
GROUP BY ALL
