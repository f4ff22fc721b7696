-- The staged readings as they stood before the loads of 2024-03-06.
-- uses: typed_copies
SELECT * EXCLUDE (ingest_seq, aqi_text, copy_rank, rank_in_load)
FROM typed_copies
WHERE ingest_seq < 1709683200
QUALIFY copy_rank = min(copy_rank) OVER (PARTITION BY measurementid)
