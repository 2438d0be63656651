WITH series AS (
    SELECT feature, count(x + y) AS pairs, list(x) AS xs, list(y) AS ys
    FROM {{humidity_features}} LEFT JOIN {{humidity_pairs}} USING (feature)
    GROUP BY feature
)
SELECT feature, pairs, correlation AS correlation_with_relative_humidity, abs(correlation) AS abs_correlation
FROM (SELECT feature, pairs, {{pearson}} AS correlation FROM series)
