SELECT runs.* RENAME (variant_name AS scenario, total_time_s AS total_pipeline_time_s), speedup AS speedup_vs_baseline
FROM {{run_throughput}} AS runs JOIN {{run_speedup}} USING (run_id)
WHERE runs.variant_name IN ('baseline', 'optimized')
