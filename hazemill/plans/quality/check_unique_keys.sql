-- uses: typed_copies
SELECT
    measurementid,
    count(*) AS n_records,
    count(DISTINCT ingest_seq) AS n_loads,
    count(DISTINCT (aqi_text, co, no, no2, o3, so2, pm2_5, pm10, nh3)) AS n_versions
FROM typed_copies
GROUP BY ALL
HAVING n_records > 1
