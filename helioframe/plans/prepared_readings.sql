-- The valid rows of the feed.
SELECT * FROM {{raw_readings}} WHERE timestamp IS NOT NULL AND ghi >= 0 AND dni >= 0 AND dhi >= 0
