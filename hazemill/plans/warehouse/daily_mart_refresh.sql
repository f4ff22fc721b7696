-- uses: daily_pollution, typed_copies
SELECT
    *,
    EXISTS (
        SELECT 1 FROM typed_copies c
        WHERE ingest_seq >= 1709683200 AND c.location = m.location
            AND c.measurement_time::DATE IS NOT DISTINCT FROM m.date
    ) AS recomputed
FROM daily_pollution m
