-- The finite, non-negative values of the staged readings that have a time, in long format.
-- uses: stage_readings
SELECT location, measurement_time, pollutant, value
FROM stage_readings UNPIVOT (value FOR pollutant IN (co, no, no2, o3, so2, pm2_5, pm10, nh3))
WHERE measurement_time IS NOT NULL AND isfinite(value) AND value >= 0
