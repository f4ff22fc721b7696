-- uses: hourly_site_series
WITH high AS (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY location ORDER BY hour_start)) AS run
    FROM hourly_site_series
    WHERE round(pm2_5, 6) > 25
)
SELECT
    location,
    min(hour_start) AS first_hour,
    max(hour_start) AS last_hour,
    count(*) AS hours,
    avg(pm2_5) AS mean_pm2_5,
    max(pm2_5) AS peak_pm2_5,
    first(hour_start ORDER BY round(pm2_5, 6) DESC, hour_start) AS peak_hour
FROM high
GROUP BY location, run
HAVING hours >= 3
