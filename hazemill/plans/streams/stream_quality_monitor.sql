-- uses: typed_copies
SELECT
    ingest_seq,
    raw_rows,
    raw_rows - count(measurementid) AS null_key_rows,
    count(measurementid) FILTER (measurement_time IS NULL) AS bad_time_rows,
    count(measurementid) FILTER (aqi_category = 'EMPTY') AS bad_aqi_rows,
    count(measurementid) FILTER (list_count([co, no, no2, o3, so2, pm2_5, pm10, nh3]) < 8) AS null_value_rows,
    count(measurementid) FILTER (0 IN (co, no, no2, o3, so2, pm2_5, pm10, nh3)) AS zero_value_rows,
    count(measurementid) FILTER (least(co, no, no2, o3, so2, pm2_5, pm10, nh3) < 0) AS negative_value_rows
FROM (SELECT ingest_seq, count(*) AS raw_rows FROM raw_readings GROUP BY ALL) LEFT JOIN typed_copies USING (ingest_seq)
GROUP BY ingest_seq, raw_rows
