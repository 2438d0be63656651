WITH files AS (
    SELECT station_id, timestamp, list_sort(list(DISTINCT [ghi, dni, dhi])) AS triples
    FROM {{bronze_records}} JOIN bronze_files USING (file_id)
    WHERE binding = 'position' AND is_kept
    GROUP BY ALL
),
feed AS (
    SELECT station_id, timestamp, list_sort(list(DISTINCT [ghi, dni, dhi])) AS triples
    FROM {{prepared_readings}}
    GROUP BY ALL
)
SELECT
    station_id,
    count(*) FILTER (feed.triples IS NULL) AS only_files,
    count(*) FILTER (files.triples IS NULL) AS only_feed,
    count(*) FILTER (files.triples = feed.triples) AS matching,
    count(*) FILTER (files.triples <> feed.triples) AS differing
FROM files FULL JOIN feed USING (station_id, timestamp)
GROUP BY ALL
