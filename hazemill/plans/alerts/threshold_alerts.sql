-- uses: hourly_site_series
WITH tested AS (
    SELECT
        l.*, location, hour_start,
        [co, no, no2, o3, so2, pm2_5, pm10, nh3][
            list_position(['co', 'no', 'no2', 'o3', 'so2', 'pm2_5', 'pm10', 'nh3'], pollutant)
        ] AS value
    FROM hourly_site_series JOIN alert_limits l ON window_hours >= 1
),
levels AS (
    SELECT *, avg(value) OVER recent AS level, count(value) OVER recent AS covered
    FROM tested
    WINDOW recent AS (PARTITION BY limit_id, location ORDER BY hour_start RANGE to_hours(window_hours - 1) PRECEDING)
)
SELECT
    limit_id, location, hour_start::DATE AS date, pollutant, severity,
    count(*) AS hours_over, min(hour_start) AS first_hour, max(level) AS peak_level
FROM levels
WHERE covered >= 0.75 * window_hours AND round(level, 6) > limit_value
GROUP BY ALL
