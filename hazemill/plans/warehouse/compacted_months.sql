-- The report of the raw compaction, without its number of files.
SELECT
    date_trunc('month', make_timestamp(ingest_seq * 1000000))::DATE AS load_month,
    sum(copies)::BIGINT AS rows_before,
    count(*) AS rows_after,
    count(DISTINCT location) AS locations,
    count(DISTINCT ingest_seq) AS loads
FROM (SELECT *, count(*) AS copies FROM raw_readings GROUP BY ALL)
GROUP BY ALL
