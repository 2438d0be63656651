WITH steps AS (
    SELECT
        *,
        timestamp > lag(timestamp) OVER (PARTITION BY station_id ORDER BY timestamp) + INTERVAL 60 MINUTES AS opens
    FROM {{prepared_readings}}
    WHERE dni >= 120
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY station_id ORDER BY timestamp) AS session FROM steps)
SELECT
    station_id, min(timestamp) AS session_start, max(timestamp) AS session_end,
    count(*) AS rows, avg(dni) AS avg_dni, max(ghi) AS max_ghi
FROM numbered
GROUP BY station_id, session
