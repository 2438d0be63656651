SELECT
    station_id, timestamp, ghi,
    TRY_CAST(date_diff('minute', lag(timestamp) OVER series, timestamp) AS INTEGER) AS minutes,
    ghi - lag(ghi) OVER series AS ghi_change,
    ghi_change / minutes AS change_per_minute
FROM {{current_readings}}
WINDOW series AS (PARTITION BY station_id ORDER BY timestamp)
QUALIFY minutes <= 60 AND abs(ghi_change) >= 200
