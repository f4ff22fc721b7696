-- uses: stage_readings
SELECT
    location,
    date_trunc('hour', measurement_time) AS hour_start,
    count(*) AS readings,
    max(aqi) FILTER (aqi BETWEEN 1 AND 5) AS aqi,
    avg(co) FILTER (isfinite(co) AND co >= 0) AS co,
    avg(no) FILTER (isfinite(no) AND no >= 0) AS no,
    avg(no2) FILTER (isfinite(no2) AND no2 >= 0) AS no2,
    avg(o3) FILTER (isfinite(o3) AND o3 >= 0) AS o3,
    avg(so2) FILTER (isfinite(so2) AND so2 >= 0) AS so2,
    avg(pm2_5) FILTER (isfinite(pm2_5) AND pm2_5 >= 0) AS pm2_5,
    avg(pm10) FILTER (isfinite(pm10) AND pm10 >= 0) AS pm10,
    avg(nh3) FILTER (isfinite(nh3) AND nh3 >= 0) AS nh3
FROM stage_readings
WHERE measurement_time >= TIMESTAMP '2020-11-27'
GROUP BY ALL
