SELECT DISTINCT
    reading_id, site_id, station_id, timestamp, received_at,
    received_at > timestamp + INTERVAL 60 MINUTES AS is_late,
    * EXCLUDE (reading_id, site_id, station_id, timestamp, received_at, year, month, day, hour, minute)
FROM {{prepared_readings}}
