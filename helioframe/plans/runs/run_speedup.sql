WITH runs AS (SELECT run_log.*, total_time_s FROM run_log JOIN {{run_throughput}} USING (run_id)),
bases AS (
    SELECT comparison_id, last(total_time_s ORDER BY started_at, run_id) AS base
    FROM runs
    WHERE is_baseline AND total_time_s IS NOT NULL
    GROUP BY ALL
)
SELECT
    run_id, comparison_id, variant_name, is_baseline, total_time_s,
    CASE
        WHEN is_baseline THEN 1.0
        WHEN base IS NULL THEN NULL
        WHEN total_time_s = 0 THEN 0.0
        ELSE round(base / total_time_s, 4)
    END AS speedup
FROM runs LEFT JOIN bases USING (comparison_id)
