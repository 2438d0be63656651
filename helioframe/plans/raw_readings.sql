-- Every row of the feed, with a timestamp if its calendar fields name a real minute.
SELECT
    *,
    CASE WHEN year BETWEEN 1 AND 9999 AND hour BETWEEN 0 AND 23 AND minute BETWEEN 0 AND 59
        THEN TRY(make_timestamp(year, month, day, hour, minute, 0))
    END AS timestamp
FROM (
    SELECT * RENAME (obs_year AS year, obs_month AS month, obs_day AS day, obs_hour AS hour, obs_minute AS minute)
    FROM solar_readings
)
