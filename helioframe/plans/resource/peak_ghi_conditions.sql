WITH ranked AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY site_id ORDER BY ghi) AS not_above,
        count(*) OVER (PARTITION BY site_id) AS total
    FROM {{daylight_readings}}
),
thresholds AS (SELECT site_id, min(ghi) AS threshold_ghi FROM ranked WHERE not_above >= 0.95 * total GROUP BY ALL)
SELECT
    site_id, ghi >= threshold_ghi AS is_peak, threshold_ghi, count(*) AS rows,
    avg(ghi) AS avg_ghi, avg(temperature) AS avg_temperature, avg(relative_humidity) AS avg_relative_humidity,
    avg(solar_zenith_angle) AS avg_solar_zenith_angle, avg(wind_speed) AS avg_wind_speed
FROM ranked JOIN thresholds USING (site_id)
GROUP BY ALL
