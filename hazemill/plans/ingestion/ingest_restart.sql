-- uses: advanced_cursors, ingest_readings
WITH stored AS (
    SELECT location, lon, lat, time, true AS was_there FROM raw_readings
    UNION ALL
    SELECT location, lon, lat, time, false FROM ingest_readings
)
SELECT
    location,
    count(DISTINCT (lon, lat, time)) FILTER (lon || lat || time IS NOT NULL AND was_there) AS keys_before,
    count(DISTINCT (lon, lat, time)) FILTER (lon || lat || time IS NOT NULL) AS keys_after,
    last_ingested_at,
    count(was_there) AS raw_rows
FROM advanced_cursors LEFT JOIN stored USING (location)
GROUP BY ALL
