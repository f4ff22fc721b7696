-- uses: hourly_site_series
SELECT
    location,
    hour_start,
    CASE WHEN count(o3) OVER eight >= 6 THEN avg(o3) OVER eight END AS o3_8h,
    CASE WHEN count(co) OVER eight >= 6 THEN avg(co) OVER eight END AS co_8h,
    CASE WHEN count(pm2_5) OVER one_day >= 18 THEN avg(pm2_5) OVER one_day END AS pm2_5_24h,
    CASE WHEN count(pm10) OVER one_day >= 18 THEN avg(pm10) OVER one_day END AS pm10_24h
FROM hourly_site_series
WINDOW
    eight AS (PARTITION BY location ORDER BY hour_start RANGE INTERVAL 7 HOUR PRECEDING),
    one_day AS (PARTITION BY location ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING)
