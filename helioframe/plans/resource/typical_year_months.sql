WITH days AS (SELECT site_id, month, year, day, avg(ghi) AS value FROM {{daylight_readings}} GROUP BY ALL),
gaps AS (
    SELECT
        site_id, month, own.year, own.day,
        abs(
            avg((other.value <= own.value)::INTEGER)
            - avg((other.value <= own.value)::INTEGER) FILTER (other.year = own.year)
        ) AS gap
    FROM days AS own JOIN days AS other USING (site_id, month)
    GROUP BY ALL
),
years AS (SELECT site_id, month, year, count(*)::INTEGER AS days, avg(gap) AS distance FROM gaps GROUP BY ALL)
SELECT *, (count(*) OVER (PARTITION BY site_id, month))::INTEGER AS candidate_years
FROM years
QUALIFY row_number() OVER (PARTITION BY site_id, month ORDER BY round(distance, 9), year) = 1
