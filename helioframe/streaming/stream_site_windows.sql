SELECT
    site_id,
    date_trunc('hour', timestamp) - to_hours(age) AS window_start,
    date_trunc('hour', timestamp) + to_hours(3 - age) AS window_end,
    count(*) AS rows, max(ghi) AS max_ghi, avg(ghi) AS avg_ghi,
    avg(temperature) AS avg_temperature, avg(relative_humidity) AS avg_relative_humidity
FROM (SELECT *, unnest([0, 1, 2]) AS age FROM {{prepared_readings}})
GROUP BY ALL
