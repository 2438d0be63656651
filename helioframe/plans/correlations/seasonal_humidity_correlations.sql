WITH series AS (
    SELECT month, is_daylight, feature, count(x + y) AS pairs, list(x) AS xs, list(y) AS ys
    FROM {{humidity_pairs}}
    GROUP BY ALL
)
SELECT month, is_daylight, feature, pairs, {{pearson}} AS correlation FROM series
