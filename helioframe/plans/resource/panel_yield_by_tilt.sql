WITH tilted AS (
    SELECT
        site_id, month, hour, tilt::INTEGER AS tilt,
        radians(solar_zenith_angle) AS z, radians(tilt) AS t, radians(abs(latitude)) AS l,
        radians(23.45 * sin(radians(360 * (284 + dayofyear(timestamp)) / 365))) * if(latitude < 0, -1, 1) AS d,
        cos(z) * cos(t) + sin(t) * (cos(z) * sin(l) - sin(d)) / cos(l) AS c,
        dni * if(solar_zenith_angle >= 90, 0, least(greatest(c, 0), 1)) + dhi * (1 + cos(t)) / 2
            + ghi * if(surface_albedo BETWEEN 0 AND 1, surface_albedo, 0.2) * (1 - cos(t)) / 2 AS p,
        greatest(0, p / 1000 * (1 - 0.004 * (temperature + 0.03 * p - 25))) AS power
    FROM {{prepared_readings}} JOIN solar_sites USING (site_id), range(0, 91, 5) AS tilts(tilt)
    WHERE abs(latitude) < 90 AND isfinite(temperature) AND isfinite(solar_zenith_angle)
        AND isfinite(ghi) AND isfinite(dni) AND isfinite(dhi)
),
hours AS (SELECT site_id, month, tilt, hour, avg(power) AS power FROM tilted GROUP BY ALL),
days AS (
    SELECT site_id, month, tilt, count(*)::INTEGER AS hours_covered, sum(power) AS daily_kwh FROM hours GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY site_id, month ORDER BY round(daily_kwh, 9) DESC, tilt) = 1 AS is_best
FROM days
