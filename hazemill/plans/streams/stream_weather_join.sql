-- uses: typed_copies
WITH air AS (
    SELECT
        location,
        date_trunc('hour', measurement_time) AS hour_start,
        max(no2) FILTER (isfinite(no2) AND no2 >= 0) AS peak_no2,
        max(pm2_5) FILTER (isfinite(pm2_5) AND pm2_5 >= 0) AS peak_pm2_5
    FROM typed_copies
    WHERE measurement_time IS NOT NULL
    GROUP BY ALL
),
weather AS (
    SELECT
        location,
        date_trunc('hour', make_timestamp(epoch_us(observed_at))) AS hour_start,
        count(*) AS reports,
        max(temp_c) AS max_temp_c,
        min(wind.speed) AS min_wind_speed
    FROM weather_reports
    GROUP BY ALL
)
SELECT air.*, reports IS NOT NULL AS has_weather, max_temp_c, min_wind_speed
FROM air LEFT JOIN weather USING (location, hour_start)
