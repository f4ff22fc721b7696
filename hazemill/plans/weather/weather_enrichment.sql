-- uses: stage_readings
WITH reports AS (SELECT * REPLACE (make_timestamp(epoch_us(observed_at)) AS observed_at) FROM weather_reports)
SELECT
    measurementid, s.location, measurement_time, aqi, report_id, observed_at, temp_c, humidity_pct,
    wind.speed AS wind_speed, wind.deg AS wind_deg, rain_mm
FROM stage_readings s LEFT JOIN reports r
    ON r.location = s.location AND observed_at BETWEEN measurement_time - INTERVAL 3 HOUR AND measurement_time
QUALIFY row_number() OVER (PARTITION BY measurementid ORDER BY observed_at DESC, report_id DESC) = 1
