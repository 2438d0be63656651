SELECT
    site_id, month,
    count(*) FILTER (humidity_band = '<30') AS rows_lt30,
    count(*) FILTER (humidity_band = '30-50') AS rows_30_50,
    count(*) FILTER (humidity_band = '50-70') AS rows_50_70,
    count(*) FILTER (humidity_band = '>=70') AS rows_ge70,
    avg(ghi) FILTER (humidity_band = '<30') AS avg_ghi_lt30,
    avg(ghi) FILTER (humidity_band = '30-50') AS avg_ghi_30_50,
    avg(ghi) FILTER (humidity_band = '50-70') AS avg_ghi_50_70,
    avg(ghi) FILTER (humidity_band = '>=70') AS avg_ghi_ge70
FROM {{daylight_readings}}
GROUP BY ALL
