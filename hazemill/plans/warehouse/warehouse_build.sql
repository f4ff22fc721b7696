-- uses: stage_readings, daily_pollution, pct_change_from_prev_year, quality_suite
WITH models(model, materialization, row_count, locations) AS (
    SELECT 'staging', 'view', count(*), count(DISTINCT location) FROM stage_readings
    UNION ALL SELECT 'fact', 'incremental', count(*), count(DISTINCT location) FROM stage_readings
    UNION ALL SELECT 'daily_pollution', 'table', count(*), count(DISTINCT location) FROM daily_pollution
    UNION ALL
    SELECT 'pct_change_from_prev_year', 'table', count(*), count(DISTINCT location) FROM pct_change_from_prev_year
),
counted AS (
    SELECT
        model, materialization, row_count, locations,
        count(status) AS checks_run,
        count(*) FILTER (status = 'warn') AS checks_warned,
        count(*) FILTER (status = 'error') AS checks_failed
    FROM models LEFT JOIN quality_suite USING (model)
    GROUP BY ALL
)
SELECT *, CASE WHEN checks_failed > 0 THEN 'error' WHEN checks_warned > 0 THEN 'warn' ELSE 'pass' END AS status
FROM counted
