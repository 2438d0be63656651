WITH daylight AS {{daylight_readings}},
months AS (SELECT site_id, year, month, count(*) AS rows, avg(ghi) AS avg_ghi FROM daylight GROUP BY ALL),
previous AS (SELECT site_id, year + 1 AS year, month, avg_ghi AS previous_avg_ghi FROM months),
normals AS (SELECT site_id, month, avg(ghi) AS normal FROM daylight GROUP BY ALL)
SELECT
    months.*, previous_avg_ghi,
    avg_ghi / previous_avg_ghi AS ratio_to_previous,
    avg_ghi / normal AS ratio_to_normal
FROM months LEFT JOIN previous USING (site_id, year, month) JOIN normals USING (site_id, month)
