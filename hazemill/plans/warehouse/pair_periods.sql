-- uses: stage_readings, latest_full_day
WITH this_year AS (
    SELECT location, latest_day, avg(COLUMNS('^(co|no|no2|o3|so2|pm2_5|pm10|nh3)$')) AS 'current_\1_avg'
    FROM stage_readings JOIN latest_full_day USING (location)
    WHERE measurement_time::DATE = latest_day
    GROUP BY 1, 2
),
last_year AS (
    SELECT location, avg(COLUMNS('^(co|no|no2|o3|so2|pm2_5|pm10|nh3)$')) AS 'prev_\1_avg'
    FROM stage_readings JOIN latest_full_day USING (location)
    WHERE measurement_time::DATE = latest_day - INTERVAL 1 YEAR
    GROUP BY 1
)
SELECT * FROM this_year JOIN last_year USING (location)
