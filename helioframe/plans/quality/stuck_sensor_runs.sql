WITH steps AS (
    SELECT
        station_id, measure, timestamp, value,
        value = lag(value) OVER series AND timestamp <= lag(timestamp) OVER series + INTERVAL 60 MINUTES AS continues
    FROM {{current_readings}}
    UNPIVOT INCLUDE NULLS (value FOR measure IN (temperature, relative_humidity, wind_speed))
    WINDOW series AS (PARTITION BY station_id, measure ORDER BY timestamp)
),
numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY station_id, measure ORDER BY timestamp) AS run
    FROM steps
)
SELECT
    station_id, measure, min(timestamp) AS run_start, max(timestamp) AS run_end,
    min(value) AS stuck_value, count(*) AS readings
FROM numbered
GROUP BY station_id, measure, run
HAVING run_end >= run_start + INTERVAL 360 MINUTES
