-- uses: load_landing_files, flatten_readings
WITH landed AS (
    SELECT location, unnest(readings, recursive := true)
    FROM landing_files JOIN load_landing_files USING (file_name)
    WHERE outcome = 'loaded'
),
together AS (
    SELECT 'raw' AS origin, location, lon, lat, time FROM raw_readings
    UNION ALL SELECT 'landed', location, lon, lat, time FROM landed
    UNION ALL SELECT 'fetched', location, lon, lat, time FROM flatten_readings
)
SELECT
    location,
    count(*) FILTER (origin = 'raw') AS raw_rows,
    count(*) FILTER (origin = 'landed') AS landed_rows,
    count(*) FILTER (origin = 'fetched') AS fetched_rows,
    count(DISTINCT (lon, lat, time)) FILTER (lon || lat || time IS NOT NULL) AS distinct_keys,
    distinct_keys - count(DISTINCT (lon, lat, time)) FILTER (lon || lat || time IS NOT NULL AND origin = 'raw')
        AS unloaded_keys
FROM together
GROUP BY location
