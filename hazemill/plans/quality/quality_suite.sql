-- uses: stage_readings, check_accepted_aqi, check_row_violations
WITH loaded AS (SELECT DISTINCT location FROM raw_readings),
pollutants AS (SELECT unnest(['co', 'no', 'no2', 'o3', 'so2', 'pm2_5', 'pm10', 'nh3']) AS name),
declared(model, location, check_name, column_name, severity) AS (
    SELECT 'staging', location, unnest(['unique', 'not_null']), 'measurementid', 'warn' FROM loaded
    UNION ALL SELECT 'staging', location, 'accepted_values', 'aqi', 'warn' FROM loaded
    UNION ALL SELECT 'fact', NULL, unnest(['unique', 'not_null']), 'measurementid', 'error'
    UNION ALL SELECT 'fact', NULL, 'not_null', 'location', 'error'
    UNION ALL SELECT 'fact', NULL, 'not_null', unnest(['measurement_time', 'aqi']), 'warn'
    UNION ALL SELECT 'fact', NULL, unnest(['not_null', 'not_zero']), name, 'warn' FROM pollutants
),
found(location, check_name, column_name) AS (
    SELECT location, 'accepted_values', 'aqi' FROM check_accepted_aqi
    UNION ALL SELECT NULL, check_name, column_name FROM check_row_violations
    UNION ALL SELECT NULL, 'unique', 'measurementid' FROM stage_readings GROUP BY measurementid HAVING count(*) > 1
    UNION ALL
    SELECT location, 'unique', 'measurementid' FROM stage_readings GROUP BY location, measurementid HAVING count(*) > 1
)
SELECT d.*, count(f.check_name) AS failures, if(failures = 0, 'pass', severity) AS status
FROM declared d LEFT JOIN found f
    ON d.location IS NOT DISTINCT FROM f.location AND d.check_name = f.check_name AND d.column_name = f.column_name
GROUP BY 1, 2, 3, 4, 5
