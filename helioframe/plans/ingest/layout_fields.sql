-- The 18 fields of an export, in file order.
SELECT position, header, lower(replace(header, ' ', '_')) AS field
FROM unnest([
    'Year', 'Month', 'Day', 'Hour', 'Minute', 'Temperature', 'Clearsky DHI', 'Clearsky DNI', 'Clearsky GHI',
    'Dew Point', 'DHI', 'DNI', 'GHI', 'Relative Humidity', 'Solar Zenith Angle', 'Surface Albedo', 'Pressure',
    'Wind Speed'
]) WITH ORDINALITY AS layout(header, position)
