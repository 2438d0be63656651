-- One row per valid reading and study measure: humidity as x, and the measure as y.
SELECT
    site_id, month, hour, ghi > 0 AS is_daylight, relative_humidity AS x,
    unnest([
        'Temperature', 'GHI', 'DNI', 'DHI', 'Solar_Zenith_Angle', 'Wind_Speed', 'Pressure', 'Surface_Albedo'
    ]) AS feature,
    unnest([temperature, ghi, dni, dhi, solar_zenith_angle, wind_speed, pressure, surface_albedo]) AS y
FROM {{prepared_readings}}
