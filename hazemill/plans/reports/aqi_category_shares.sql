-- uses: stage_readings
SELECT
    location,
    date_trunc('month', measurement_time)::DATE AS month_start,
    count(*) FILTER (aqi_category = 'Good') AS n_good,
    count(*) FILTER (aqi_category = 'Fair') AS n_fair,
    count(*) FILTER (aqi_category = 'Moderate') AS n_moderate,
    count(*) FILTER (aqi_category = 'Poor') AS n_poor,
    count(*) FILTER (aqi_category = 'Very Poor') AS n_very_poor,
    count(*) FILTER (aqi_category = 'EMPTY') AS n_empty,
    CASE greatest(n_good, n_fair, n_moderate, n_poor, n_very_poor)
        WHEN 0 THEN NULL
        WHEN n_very_poor THEN 'Very Poor'
        WHEN n_poor THEN 'Poor'
        WHEN n_moderate THEN 'Moderate'
        WHEN n_fair THEN 'Fair'
        ELSE 'Good'
    END AS usual_category,
    (n_poor + n_very_poor) / nullif(count(*) - n_empty, 0) AS poor_share
FROM stage_readings
WHERE measurement_time IS NOT NULL
GROUP BY 1, 2
