WITH series AS (
    SELECT site_id, feature, count(x + y) AS pairs, list(x) AS xs, list(y) AS ys FROM {{humidity_pairs}} GROUP BY ALL
)
SELECT
    *,
    (row_number() OVER (PARTITION BY site_id ORDER BY round(abs(correlation), 9) DESC NULLS LAST, feature))::INTEGER
        AS strength_rank
FROM (SELECT site_id, feature, pairs, {{pearson}} AS correlation FROM series)
