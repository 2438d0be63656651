-- The valid message that arrived last for each station and minute.
SELECT *
FROM {{prepared_readings}}
QUALIFY row_number() OVER (PARTITION BY station_id, timestamp ORDER BY received_at DESC, reading_id DESC) = 1
