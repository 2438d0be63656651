SELECT
    site_id, month, hour, count(*) AS rows, avg((ghi > 0)::INTEGER) AS daylight_share,
    avg(ghi) AS avg_ghi, avg(dni) AS avg_dni, avg(dhi) AS avg_dhi,
    avg(temperature) AS avg_temperature, avg(relative_humidity) AS avg_relative_humidity
FROM {{prepared_readings}}
GROUP BY ALL
