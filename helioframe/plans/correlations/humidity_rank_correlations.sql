WITH ranked AS (
    SELECT
        feature,
        (rank() OVER by_x + count(*) OVER by_x) / 2 AS rank_x,
        (rank() OVER by_y + count(*) OVER by_y) / 2 AS rank_y
    FROM {{humidity_pairs}}
    WHERE isfinite(x) AND isfinite(y)
    WINDOW by_x AS (PARTITION BY feature ORDER BY x), by_y AS (PARTITION BY feature ORDER BY y)
)
SELECT feature, count(rank_x) AS pairs, nullif(corr(rank_x, rank_y), 'NaN') AS spearman
FROM {{humidity_features}} LEFT JOIN ranked USING (feature)
GROUP BY feature
