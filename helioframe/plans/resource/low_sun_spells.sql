WITH dull AS (
    SELECT site_id, timestamp::DATE AS date, sum(ghi) AS arrived, sum(clearsky_ghi) AS possible
    FROM {{prepared_readings}}
    WHERE clearsky_ghi > 0
    GROUP BY ALL
    HAVING arrived < possible / 2
),
numbered AS (SELECT *, date - (row_number() OVER (PARTITION BY site_id ORDER BY date))::INTEGER AS spell FROM dull)
SELECT
    site_id, min(date) AS first_date, max(date) AS last_date, count(*)::INTEGER AS days,
    sum(arrived) / sum(possible) AS clear_sky_index
FROM numbered
GROUP BY site_id, spell
HAVING count(*) >= 2
