-- uses: stage_readings
SELECT *, measurement_time::DATE AS measurement_date FROM stage_readings
