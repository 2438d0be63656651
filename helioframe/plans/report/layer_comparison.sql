SELECT unnest(['bronze', 'silver']) AS layer, * EXCLUDE (scenario)
FROM {{scenario_comparison}}
WHERE scenario = 'optimized'
