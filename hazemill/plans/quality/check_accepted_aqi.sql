-- uses: stage_readings
SELECT location, aqi, count(*) AS n_records, min(measurement_time) AS first_time, max(measurement_time) AS last_time
FROM stage_readings
WHERE aqi NOT BETWEEN 1 AND 5
GROUP BY ALL
