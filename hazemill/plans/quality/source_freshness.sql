-- uses: stage_readings
WITH loads AS (SELECT location, max(ingest_seq) AS last_load FROM raw_readings GROUP BY ALL),
readings AS (SELECT location, max(measurement_time) AS last_reading_at FROM stage_readings GROUP BY ALL),
names AS (SELECT DISTINCT location, true AS in_list FROM sites WHERE location IS NOT NULL)
SELECT
    location,
    coalesce(in_list, false) AS listed,
    make_timestamp(last_load * 1000000) AS last_loaded_at,
    max(last_load) OVER () - last_load AS age_seconds,
    last_reading_at,
    CASE WHEN last_load IS NULL THEN 'never_loaded' WHEN age_seconds > 21600 THEN 'error' ELSE 'pass' END AS status
FROM loads LEFT JOIN readings USING (location) FULL JOIN names USING (location)
