-- uses: stage_readings
SELECT * FROM stage_readings
QUALIFY row_number() OVER (PARTITION BY location ORDER BY measurement_time NULLS LAST, measurementid) <= 100
