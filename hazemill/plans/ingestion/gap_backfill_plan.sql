-- uses: hourly_site_series
WITH neighbours AS (
    SELECT
        location,
        epoch(hour_start)::BIGINT AS present,
        lead(present) OVER (PARTITION BY location ORDER BY hour_start) AS next_present
    FROM hourly_site_series
),
missing AS (SELECT *, unnest(range(present + 3600, next_present, 3600)) AS absent FROM neighbours)
SELECT
    location,
    min(absent) AS range_start,
    max(absent) AS range_end,
    count(*) AS missing_hours,
    (next_present - present) // 3600 - 1 AS gap_hours
FROM missing
GROUP BY location, present, next_present, (absent - present - 3600) // (720 * 3600)
