-- uses: flatten_readings, read_cursor
SELECT r.* EXCLUDE (response_id, reading_index)
FROM flatten_readings r JOIN read_cursor USING (location)
WHERE ingest_seq > cursor
