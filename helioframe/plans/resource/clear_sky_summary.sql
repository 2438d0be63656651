SELECT
    site_id, month,
    count(*) FILTER (ghi / clearsky_ghi < 0.4) AS overcast_rows,
    count(*) FILTER (ghi / clearsky_ghi >= 0.4 AND ghi / clearsky_ghi < 0.8) AS mixed_rows,
    count(*) FILTER (ghi / clearsky_ghi >= 0.8) AS clear_rows,
    sum(ghi) / sum(clearsky_ghi) AS clear_sky_index,
    sum(dhi) / nullif(sum(ghi), 0) AS diffuse_fraction
FROM {{prepared_readings}}
WHERE clearsky_ghi >= 50
GROUP BY ALL
