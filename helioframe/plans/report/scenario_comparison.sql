WITH kept AS (
    SELECT *, count(*) OVER (PARTITION BY binding) AS rows_processed FROM {{bronze_records}} WHERE is_kept
)
SELECT
    CASE binding WHEN 'header' THEN 'baseline' ELSE 'optimized' END AS scenario,
    month, avg(ghi) AS avg_ghi, avg(dni) AS avg_dni, avg(dhi) AS avg_dhi, avg(temperature) AS avg_temperature,
    rows_processed
FROM kept
WHERE ghi > 0
GROUP BY ALL
