SELECT *
FROM (SELECT feature, correlation_with_relative_humidity AS correlation FROM {{humidity_study}})
PIVOT (
    max(correlation)
    FOR feature IN (Temperature, GHI, DNI, DHI, Solar_Zenith_Angle, Wind_Speed, Pressure, Surface_Albedo)
)
