SELECT
    station_id, reading_id, timestamp, ghi, temperature, relative_humidity, wind_speed,
    timestamp < max(timestamp) OVER () - INTERVAL 24 HOURS AS is_silent
FROM {{prepared_readings}}
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY timestamp DESC, received_at DESC, reading_id DESC) = 1
