-- uses: hourly_values
SELECT
    location, pollutant, hour_start,
    value AS hourly_value,
    count(value) OVER week_before AS baseline_hours,
    avg(value) OVER week_before AS baseline_mean,
    (value - baseline_mean) / stddev_samp(value) OVER week_before AS z_score
FROM hourly_values
WINDOW week_before AS (
    PARTITION BY location, pollutant ORDER BY hour_start
    RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
)
QUALIFY baseline_hours >= 48 AND stddev_samp(value) OVER week_before > 0.001 AND round(z_score, 6) > 5
