-- uses: typed_copies
SELECT
    measurement_time::DATE AS date,
    location,
    count(*) AS readings,
    avg(COLUMNS('^(co|no|no2|o3|so2|pm2_5|pm10|nh3)$')) AS 'daily_\1_avg'
FROM (
    SELECT * FROM typed_copies
    WHERE ingest_seq - epoch(measurement_time) <= 259200
    QUALIFY copy_rank = min(copy_rank) OVER (PARTITION BY measurementid)
)
GROUP BY 1, 2
