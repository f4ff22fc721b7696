-- The cursors after a commit, without the time of the commit.
-- uses: read_cursor, response_triage
WITH RECURSIVE reached(location, cursor, reach) AS (
    SELECT location, cursor, cursor FROM read_cursor
    UNION
    SELECT r.location, cursor, range_end
    FROM reached r
    JOIN api_responses a ON a.location = r.location AND range_start <= reach AND range_end > reach
    JOIN response_triage t USING (response_id)
    WHERE outcome = 'ok'
)
SELECT
    *,
    EXISTS (SELECT 1 FROM api_responses a WHERE a.location = moved.location AND range_end > last_ingested_at) AS held
FROM (SELECT location, cursor AS previous_cursor, max(reach) AS last_ingested_at FROM reached GROUP BY ALL) moved
