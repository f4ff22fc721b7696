-- uses: typed_copies
WITH arrivals AS (
    SELECT min(ingest_seq) AS ingest_seq, epoch(measurement_time)::BIGINT AS measured
    FROM typed_copies
    WHERE measurement_time IS NOT NULL
    GROUP BY measurementid, measurement_time
),
marks AS (
    SELECT ingest_seq, (SELECT max(measured) FROM arrivals e WHERE e.ingest_seq < l.ingest_seq) AS mark
    FROM (SELECT DISTINCT ingest_seq FROM arrivals) l
)
SELECT
    ingest_seq,
    count(*) AS new_readings,
    count(*) FILTER (ingest_seq - measured > 259200) AS late_readings,
    median(ingest_seq - measured) AS median_lag,
    max(ingest_seq - measured) AS max_lag,
    count(*) FILTER (measured < mark) AS behind_mark
FROM arrivals JOIN marks USING (ingest_seq)
GROUP BY ALL
