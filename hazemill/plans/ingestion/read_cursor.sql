WITH newest AS (
    SELECT location, nullif(last_ingested_at, 0) AS stored
    FROM ingest_cursors
    QUALIFY row_number() OVER (PARTITION BY location ORDER BY updated_at DESC, last_ingested_at DESC NULLS LAST) = 1
)
SELECT DISTINCT location, coalesce(stored, 1606780800) AS cursor, stored IS NULL AS from_default
FROM sites LEFT JOIN newest USING (location)
WHERE location IS NOT NULL
