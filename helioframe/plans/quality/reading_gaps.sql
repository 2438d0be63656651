WITH steps AS (
    SELECT
        station_id,
        lag(timestamp) OVER (PARTITION BY station_id ORDER BY timestamp) AS gap_start,
        timestamp AS gap_end
    FROM {{current_readings}}
)
SELECT
    station_id, gap_start, gap_end,
    date_diff('minute', gap_start, gap_end) AS gap_minutes,
    (gap_minutes - 1) // interval_minutes AS missing_readings
FROM steps JOIN solar_stations USING (station_id)
WHERE interval_minutes > 0 AND gap_minutes > interval_minutes
