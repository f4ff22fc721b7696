-- uses: stage_readings
WITH stored AS (SELECT location, count(*) AS n FROM stage_readings GROUP BY ALL),
listed AS (SELECT DISTINCT location, true AS is_listed FROM sites WHERE location IS NOT NULL)
SELECT
    location,
    CASE WHEN is_listed IS NULL THEN 'archive' WHEN n IS NULL THEN 'backfill' ELSE 'keep' END AS action,
    coalesce(n, 0) AS rows_before,
    if(is_listed, rows_before, 0) AS rows_after,
    rows_before - rows_after AS rows_archived
FROM stored FULL JOIN listed USING (location)
