-- Times are rounded as the decimal numbers that they were logged as, so that a half goes away from zero.
SELECT
    run_id, comparison_id, variant_name, rows_processed,
    coalesce(round(TRY_CAST(load_time_s::VARCHAR AS DECIMAL(38, 24)), 4)::DOUBLE, load_time_s) AS load_time_s,
    coalesce(round(TRY_CAST(processing_time_s::VARCHAR AS DECIMAL(38, 24)), 4)::DOUBLE, processing_time_s)
        AS processing_time_s,
    coalesce(round(TRY_CAST(total::VARCHAR AS DECIMAL(38, 24)), 4)::DOUBLE, total) AS total_time_s,
    CASE WHEN total = 0 THEN 0.0 ELSE round(rows_processed / total, 2) END AS rows_per_second
FROM (SELECT *, load_time_s + processing_time_s AS total FROM run_log)
