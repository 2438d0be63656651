WITH anomalies AS (
    SELECT
        feature,
        x - avg(x) OVER alike AS anomaly_x,
        y - avg(y) OVER alike AS anomaly_y,
        x > min(x) OVER alike AS x_varies,
        y > min(y) OVER alike AS y_varies
    FROM {{humidity_pairs}}
    WHERE isfinite(x) AND isfinite(y)
    WINDOW alike AS (PARTITION BY feature, site_id, month, hour)
)
SELECT
    feature,
    count(anomaly_x) AS pairs,
    CASE WHEN bool_or(x_varies) AND bool_or(y_varies) THEN corr(anomaly_x, anomaly_y) END AS correlation
FROM {{humidity_features}} LEFT JOIN anomalies USING (feature)
GROUP BY feature
