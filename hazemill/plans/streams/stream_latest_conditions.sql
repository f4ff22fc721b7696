-- uses: stage_readings
SELECT * FROM stage_readings
WHERE measurement_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location ORDER BY measurement_time DESC, measurementid) = 1
