-- Every copy of a reading that exceeds a one-hour limit; the stream alerts on one per limit and reading.
-- uses: typed_copies
SELECT DISTINCT limit_id, measurementid, location, measurement_time, pollutant, severity, observed_value
FROM (FROM typed_copies UNPIVOT (observed_value FOR pollutant IN (co, no, no2, o3, so2, pm2_5, pm10, nh3)))
JOIN alert_limits USING (pollutant)
WHERE measurement_time IS NOT NULL AND window_hours = 1 AND isfinite(observed_value) AND observed_value > limit_value
