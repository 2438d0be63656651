SELECT
    station_id,
    count(DISTINCT timestamp) AS present,
    count(DISTINCT timestamp::DATE) AS active_days,
    min(timestamp) AS first_timestamp,
    max(timestamp) AS last_timestamp,
    CASE WHEN interval_minutes > 0 AND present > 0 THEN present * interval_minutes / (1440 * active_days) END
        AS completeness
FROM solar_stations LEFT JOIN {{prepared_readings}} USING (station_id)
GROUP BY station_id, interval_minutes
