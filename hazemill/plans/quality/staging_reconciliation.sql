-- uses: typed_copies
SELECT
    location,
    raw_rows,
    raw_rows - count(copy_rank) AS null_key_rows,
    count(*) FILTER (copy_rank > 1) AS superseded_rows,
    count(*) FILTER (copy_rank = 1) AS staged_rows,
    count(*) FILTER (copy_rank = 1 AND (lon IS NULL OR lat IS NULL)) AS bad_position,
    count(*) FILTER (copy_rank = 1 AND measurement_time IS NULL) AS bad_time,
    count(*) FILTER (copy_rank = 1 AND aqi IS NULL AND aqi_text IS NOT NULL) AS bad_aqi
FROM (SELECT location, count(*) AS raw_rows FROM raw_readings GROUP BY ALL) LEFT JOIN typed_copies USING (location)
GROUP BY location, raw_rows
