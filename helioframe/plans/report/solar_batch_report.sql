-- The two studies run over the kept records of the files, which stand in for the feed here.
WITH solar_readings AS (
    SELECT
        0 AS site_id,
        * EXCLUDE (timestamp)
        RENAME (year AS obs_year, month AS obs_month, day AS obs_day, hour AS obs_hour, minute AS obs_minute)
    FROM {{bronze_records}}
    WHERE binding = 'position'
)
SELECT scenario || '_monthly' AS table_name, month::VARCHAR AS row_key, metric, value
FROM {{scenario_comparison}}
UNPIVOT INCLUDE NULLS (value FOR metric IN (avg_ghi, avg_dni, avg_dhi, avg_temperature))
UNION ALL
SELECT * FROM {{ghi_study}}
UNION ALL
SELECT 'relative_humidity_correlations', feature, metric, value
FROM {{humidity_study}}
UNPIVOT INCLUDE NULLS (value FOR metric IN (correlation_with_relative_humidity, abs_correlation))
