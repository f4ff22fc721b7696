-- uses: hourly_site_series
WITH expected AS (
    SELECT location, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM hourly_site_series
    GROUP BY location
),
days AS (
    SELECT location, hour_start::DATE AS day, count(*) AS due, count(readings) AS present
    FROM expected LEFT JOIN hourly_site_series USING (location, hour_start)
    GROUP BY ALL
)
SELECT
    location,
    date_trunc('month', day)::DATE AS month_start,
    sum(due)::BIGINT AS expected_hours,
    sum(present)::BIGINT AS present_hours,
    sum(present) / sum(due) AS completeness,
    count(*) FILTER (present = 24) AS full_days
FROM days
GROUP BY ALL
