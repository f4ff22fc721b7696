-- uses: response_triage
WITH ranges AS (
    SELECT a.location, range_start, range_end, outcome = 'ok' AS ok
    FROM api_responses a JOIN response_triage USING (response_id)
    WHERE range_end > range_start
),
bounds AS (SELECT DISTINCT location, unnest([range_start, range_end]) AS bound FROM ranges),
sides AS (
    SELECT
        location,
        bound,
        coalesce(NOT bool_or(ok) FILTER (range_start < bound AND bound <= range_end), false) AS lost_before,
        coalesce(NOT bool_or(ok) FILTER (range_start <= bound AND bound < range_end), false) AS lost_after
    FROM bounds JOIN ranges USING (location)
    GROUP BY ALL
),
stretches AS (
    SELECT a.location, a.bound AS lost_from, min(b.bound) AS lost_until
    FROM sides a JOIN sides b ON a.location = b.location AND b.bound > a.bound
    WHERE a.lost_after AND NOT a.lost_before AND NOT b.lost_after
    GROUP BY ALL
)
SELECT s.*, lost_until - lost_from AS lost_seconds, count(*) AS failed_responses
FROM stretches s JOIN ranges r ON s.location = r.location AND range_start < lost_until AND range_end > lost_from
WHERE NOT ok
GROUP BY ALL
