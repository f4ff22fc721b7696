-- uses: stage_readings
WITH cells AS (
    SELECT
        measurementid, location, measurement_time,
        unnest(['measurement_time', 'aqi', 'co', 'no', 'no2', 'o3', 'so2', 'pm2_5', 'pm10', 'nh3']) AS column_name,
        unnest([epoch(measurement_time), aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3]) AS value
    FROM stage_readings
)
SELECT measurementid, if(value IS NULL, 'not_null', 'not_zero') AS check_name, column_name, location, measurement_time
FROM cells
WHERE value IS NULL OR (value = 0 AND column_name NOT IN ('measurement_time', 'aqi'))
