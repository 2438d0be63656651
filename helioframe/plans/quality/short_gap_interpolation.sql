WITH long AS (
    SELECT station_id, timestamp, measure, value
    FROM {{current_readings}}
    UNPIVOT INCLUDE NULLS (value FOR measure IN (temperature, relative_humidity, wind_speed))
),
measured AS (SELECT * FROM long WHERE value IS NOT NULL),
filled AS (
    SELECT
        long.*,
        date_diff('minute', earlier.timestamp, later.timestamp) AS span,
        CASE WHEN long.value IS NULL AND span <= 180 THEN
            earlier.value
            + (later.value - earlier.value) * date_diff('minute', earlier.timestamp, long.timestamp) / span
        END AS estimate
    FROM long
    ASOF LEFT JOIN measured AS earlier
        ON long.station_id = earlier.station_id AND long.measure = earlier.measure
        AND long.timestamp > earlier.timestamp
    ASOF LEFT JOIN measured AS later
        ON long.station_id = later.station_id AND long.measure = later.measure
        AND long.timestamp < later.timestamp
)
SELECT
    station_id, timestamp,
    max(coalesce(value, estimate)) FILTER (measure = 'temperature') AS temperature,
    max(coalesce(value, estimate)) FILTER (measure = 'relative_humidity') AS relative_humidity,
    max(coalesce(value, estimate)) FILTER (measure = 'wind_speed') AS wind_speed,
    count(estimate)::INTEGER AS filled_values
FROM filled
GROUP BY ALL
