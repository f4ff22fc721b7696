-- uses: stage_readings
SELECT
    measurement_time::DATE AS date,
    location,
    count(*) AS readings,
    avg(COLUMNS('^(co|no|no2|o3|so2|pm2_5|pm10|nh3)$')) AS 'daily_\1_avg'
FROM stage_readings
GROUP BY 1, 2
