WITH measures AS (
    SELECT *
    FROM unnest([
        'temperature', 'clearsky_dhi', 'clearsky_dni', 'clearsky_ghi', 'dew_point', 'dhi', 'dni', 'ghi',
        'relative_humidity', 'solar_zenith_angle', 'surface_albedo', 'pressure', 'wind_speed'
    ]) WITH ORDINALITY AS measures(measure, position)
),
readings AS (
    SELECT list([
        temperature, clearsky_dhi, clearsky_dni, clearsky_ghi, dew_point, dhi, dni, ghi,
        relative_humidity, solar_zenith_angle, surface_albedo, pressure, wind_speed
    ]) AS all_rows
    FROM {{prepared_readings}}
),
columns AS (SELECT measure, [reading[position] FOR reading IN all_rows] AS cells FROM measures, readings),
series AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b, a.cells AS xs, b.cells AS ys
    FROM columns AS a JOIN columns AS b ON a.measure < b.measure
)
SELECT
    measure_a, measure_b,
    coalesce(list_count([pair[1] + pair[2] FOR pair IN list_zip(xs, ys)]), 0) AS pairs,
    {{pearson}} AS correlation
FROM series
