SELECT timestamp, month, ghi, dni, dhi, temperature, relative_humidity, count(*) OVER () AS rows_processed
FROM {{prepared_readings}}
ORDER BY ALL NULLS FIRST
LIMIT 5
