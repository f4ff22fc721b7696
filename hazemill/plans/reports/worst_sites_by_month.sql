-- uses: daily_site_series
WITH qualified AS (
    SELECT
        date_trunc('month', date)::DATE AS month_start, pollutant, location,
        count(*) AS days, avg(daily_mean) AS mean
    FROM daily_site_series
    GROUP BY ALL
    HAVING days >= 3
),
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY month_start, pollutant ORDER BY round(mean, 6) DESC, location))::INT AS n
    FROM qualified
)
SELECT a.month_start, a.pollutant, a.n AS site_rank, a.location, a.days, a.mean AS monthly_mean, b.n AS previous_rank
FROM ranked a LEFT JOIN ranked b
    ON a.pollutant = b.pollutant AND a.location = b.location AND a.month_start = b.month_start + INTERVAL 1 MONTH
WHERE a.n <= 10
