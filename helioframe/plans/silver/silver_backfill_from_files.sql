SELECT
    station_id, timestamp, source, source_id, received_at, temperature, clearsky_dhi, clearsky_dni, clearsky_ghi,
    dew_point, dhi, dni, ghi, relative_humidity, solar_zenith_angle, surface_albedo, pressure, wind_speed
FROM (
    SELECT *, 'feed' AS source, reading_id AS source_id FROM {{prepared_readings}}
    UNION ALL BY NAME
    SELECT *, 'file' AS source, file_id AS source_id
    FROM {{bronze_records}} JOIN bronze_files USING (file_id)
    WHERE binding = 'header' AND is_kept
)
QUALIFY row_number() OVER (
    PARTITION BY station_id, timestamp ORDER BY source = 'feed' DESC, received_at DESC, source_id DESC, line_no DESC
) = 1
