SELECT runs.* RENAME (variant_name AS layer, load_time_s AS load_and_count_time_s), speedup AS speedup_vs_bronze
FROM {{run_throughput}} AS runs JOIN {{run_speedup}} USING (run_id)
WHERE runs.variant_name IN ('bronze', 'silver')
