-- The eight measures of the humidity study.
SELECT unnest([
    'Temperature', 'GHI', 'DNI', 'DHI', 'Solar_Zenith_Angle', 'Wind_Speed', 'Pressure', 'Surface_Albedo'
]) AS feature
