WITH hours AS (
    SELECT station_id, date_trunc('hour', timestamp) AS hour_start, avg(relative_humidity) AS humidity, avg(ghi) AS ghi
    FROM {{prepared_readings}}
    GROUP BY ALL
),
shifted AS (
    SELECT station_id, lag_hours, hour_start + to_hours(lag_hours) AS hour_start, humidity
    FROM (SELECT *, unnest(range(-24, 25)) AS lag_hours FROM hours WHERE humidity IS NOT NULL)
),
paired AS (SELECT lag_hours, shifted.humidity, ghi FROM shifted JOIN hours USING (station_id, hour_start)),
series AS (
    SELECT lag_hours, count(humidity) AS pairs, list(humidity) AS xs, list(ghi) AS ys
    FROM range(-24, 25) AS lags(lag_hours) LEFT JOIN paired USING (lag_hours)
    GROUP BY ALL
)
SELECT lag_hours::INTEGER AS lag_hours, pairs, {{pearson}} AS correlation FROM series
