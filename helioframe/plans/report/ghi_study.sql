SELECT 'research_monthly_ghi' AS table_name, month::VARCHAR AS row_key, metric, value
FROM {{monthly_conditions}}
UNPIVOT INCLUDE NULLS (value FOR metric IN (avg_ghi, avg_temperature, avg_relative_humidity, avg_wind_speed))
UNION ALL
SELECT 'research_humidity_bands', humidity_band, metric, value
FROM (SELECT * REPLACE ("rows"::DOUBLE AS "rows") FROM {{humidity_band_summary}})
UNPIVOT INCLUDE NULLS (value FOR metric IN (avg_ghi, avg_temperature, "rows"))
UNION ALL
SELECT 'research_ghi_correlations', 'all', metric, value
FROM {{ghi_correlations}}
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
