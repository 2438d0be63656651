SELECT
    variant_name,
    length(rows_processed::VARCHAR)::INTEGER AS size_digits,
    count(*) AS runs,
    quantile_cont(total, 0.5) AS median_total_s,
    quantile_cont(total, 0.9) AS p90_total_s,
    CASE WHEN sum(total) = 0 THEN 0.0 ELSE sum(rows_processed) / sum(total) END AS rows_per_second
FROM (SELECT *, load_time_s + processing_time_s AS total FROM run_log)
WHERE rows_processed >= 0 AND total IS NOT NULL
GROUP BY ALL
