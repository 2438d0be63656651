SELECT * EXCLUDE (pairs)
FROM {{stream_humidity_correlations}}
ORDER BY abs_correlation DESC NULLS LAST, feature
