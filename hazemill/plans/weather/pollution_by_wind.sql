-- uses: stage_readings, weather_enrichment
SELECT
    s.location,
    CASE
        WHEN wind_speed >= 0 AND wind_speed < 0.5 THEN 'calm'
        WHEN wind_speed >= 0.5 AND NOT isnan(wind_speed) AND wind_deg BETWEEN 0 AND 360
            THEN ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][round(wind_deg / 45)::INT + 1]
        ELSE 'unknown'
    END AS sector,
    count(*) AS readings,
    count(*) / sum(count(*)) OVER (PARTITION BY s.location) AS share,
    avg(no2) FILTER (isfinite(no2) AND no2 >= 0) AS mean_no2,
    avg(pm2_5) FILTER (isfinite(pm2_5) AND pm2_5 >= 0) AS mean_pm2_5
FROM stage_readings s JOIN weather_enrichment USING (measurementid)
GROUP BY 1, 2
