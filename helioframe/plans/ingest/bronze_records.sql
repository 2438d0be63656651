-- Every record twice: with its cells bound by position, and by the header of its file.
WITH cells AS {{bronze_cells}},
layout AS {{layout_fields}},
named AS (
    SELECT file_id, field, min(cells.position) AS position
    FROM cells JOIN layout ON lower(replace(replace(cell, chr(65279), ''), ' ', '_')) = field
    WHERE line_no = 1
    GROUP BY ALL
),
bound AS (
    SELECT 'position' AS binding, field, cells.* FROM cells JOIN layout USING (position)
    UNION ALL
    SELECT 'header', field, cells.* FROM cells JOIN named USING (file_id, position)
),
records AS (
    SELECT
        binding, file_id, line_no,
        max(whole) FILTER (field = 'year') AS year,
        max(whole) FILTER (field = 'month') AS month,
        max(whole) FILTER (field = 'day') AS day,
        max(whole) FILTER (field = 'hour') AS hour,
        max(whole) FILTER (field = 'minute') AS minute,
        max(number) FILTER (field = 'temperature') AS temperature,
        max(number) FILTER (field = 'clearsky_dhi') AS clearsky_dhi,
        max(number) FILTER (field = 'clearsky_dni') AS clearsky_dni,
        max(number) FILTER (field = 'clearsky_ghi') AS clearsky_ghi,
        max(number) FILTER (field = 'dew_point') AS dew_point,
        max(number) FILTER (field = 'dhi') AS dhi,
        max(number) FILTER (field = 'dni') AS dni,
        max(number) FILTER (field = 'ghi') AS ghi,
        max(number) FILTER (field = 'relative_humidity') AS relative_humidity,
        max(number) FILTER (field = 'solar_zenith_angle') AS solar_zenith_angle,
        max(number) FILTER (field = 'surface_albedo') AS surface_albedo,
        max(number) FILTER (field = 'pressure') AS pressure,
        max(number) FILTER (field = 'wind_speed') AS wind_speed
    FROM bound
    WHERE line_no <> 1 AND NOT is_blank
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN year BETWEEN 1 AND 9999 AND hour BETWEEN 0 AND 23 AND minute BETWEEN 0 AND 59
        THEN TRY(make_timestamp(year, month, day, hour, minute, 0))
    END AS timestamp,
    coalesce(timestamp IS NOT NULL AND ghi >= 0 AND dni >= 0 AND dhi >= 0, false) AS is_kept
FROM records
