-- uses: typed_copies
SELECT * EXCLUDE (ingest_seq, aqi_text, copy_rank, rank_in_load) FROM typed_copies WHERE copy_rank = 1
