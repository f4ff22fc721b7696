-- Every keyed raw row, converted, with its rank among the copies of its reading overall and within its load.
SELECT
    md5(concat_ws('-', location, lon, lat, time)) AS measurementid,
    location,
    CASE WHEN regexp_full_match(lon, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        THEN try_cast(lon AS DOUBLE) END AS lon,
    CASE WHEN regexp_full_match(lat, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        THEN try_cast(lat AS DOUBLE) END AS lat,
    CASE WHEN seconds BETWEEN -62135596800 AND 253402300799
        THEN make_timestamp(seconds * 1000000) END AS measurement_time,
    aqi_number AS aqi,
    CASE WHEN aqi_number BETWEEN 1 AND 5
        THEN ['Good', 'Fair', 'Moderate', 'Poor', 'Very Poor'][aqi_number] ELSE 'EMPTY' END AS aqi_category,
    co, no, no2, o3, so2, pm2_5, pm10, nh3,
    ingest_seq,
    aqi AS aqi_text,
    copy_rank,
    rank_in_load
FROM (
    SELECT
        *,
        CASE WHEN regexp_full_match(time, ' *[+-]?[0-9]+ *') THEN try_cast(time AS BIGINT) END AS seconds,
        CASE WHEN regexp_full_match(aqi, ' *[+-]?[0-9]+ *') THEN try_cast(aqi AS BIGINT) END AS aqi_number,
        row_number() OVER (
            PARTITION BY location, lon, lat, time
            ORDER BY ingest_seq DESC, aqi DESC,
                co DESC, no DESC, no2 DESC, o3 DESC, so2 DESC, pm2_5 DESC, pm10 DESC, nh3 DESC
        ) AS copy_rank,
        row_number() OVER (
            PARTITION BY location, lon, lat, time, ingest_seq
            ORDER BY aqi DESC, co DESC, no DESC, no2 DESC, o3 DESC, so2 DESC, pm2_5 DESC, pm10 DESC, nh3 DESC
        ) AS rank_in_load
    FROM raw_readings
    WHERE lon IS NOT NULL AND lat IS NOT NULL AND time IS NOT NULL
)
