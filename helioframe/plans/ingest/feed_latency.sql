WITH messages AS (
    SELECT DISTINCT reading_id, site_id, received_at, date_diff('minute', timestamp, received_at) AS delay
    FROM {{prepared_readings}}
)
SELECT
    site_id,
    date_trunc('month', received_at)::DATE AS arrival_month,
    count(*) AS messages,
    count(*) FILTER (delay < 0) AS early_messages,
    quantile_cont(delay, 0.5) AS p50_minutes,
    quantile_cont(delay, 0.95) AS p95_minutes,
    quantile_cont(delay, 0.99) AS p99_minutes,
    max(delay) AS max_minutes
FROM messages
GROUP BY ALL
