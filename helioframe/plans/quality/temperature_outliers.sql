WITH readings AS (SELECT DISTINCT * FROM {{prepared_readings}} WHERE isfinite(temperature)),
centred AS (SELECT *, median(temperature) OVER (PARTITION BY site_id, month) AS median_temperature FROM readings),
scaled AS (
    SELECT *, median(abs(temperature - median_temperature)) OVER (PARTITION BY site_id, month) AS mad FROM centred
)
SELECT
    reading_id, site_id, timestamp, temperature, median_temperature, mad,
    (temperature - median_temperature) / (1.4826 * mad) AS score
FROM scaled
WHERE mad > 0 AND abs(score) > 3.5
