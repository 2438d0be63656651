WITH compared AS (
    SELECT
        site_id, station_id, ghi,
        avg(ghi) OVER (
            PARTITION BY site_id, timestamp
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
        ) AS peer_ghi
    FROM {{current_readings}}
    WHERE ghi > 0
)
SELECT
    site_id, station_id, count(*) AS compared, avg(ghi) AS avg_ghi, avg(peer_ghi) AS avg_peer_ghi,
    avg(ghi) / avg(peer_ghi) AS ghi_ratio
FROM compared
WHERE peer_ghi IS NOT NULL
GROUP BY ALL
