SELECT
    station_id, timestamp, site_id, reading_id,
    * EXCLUDE (station_id, timestamp, site_id, reading_id, year, month, day, hour, minute)
FROM {{current_readings}}
