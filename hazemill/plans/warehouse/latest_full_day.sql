-- uses: stage_readings
SELECT location, max(measurement_time)::DATE - 1 AS latest_day FROM stage_readings GROUP BY ALL
