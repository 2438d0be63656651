SELECT
    year, month,
    count(*) FILTER (received_at < '2019-07-01') AS rows_before,
    count(*) AS rows_after,
    bool_or(received_at >= '2019-07-01') AS rebuilt,
    avg(ghi) FILTER (ghi > 0) AS avg_ghi
FROM {{prepared_readings}}
GROUP BY ALL
