-- uses: hourly_values
SELECT
    location, hour_start::DATE AS date, pollutant,
    count(*) AS hours, avg(value) AS daily_mean, min(value) AS daily_min, max(value) AS daily_max
FROM hourly_values
GROUP BY ALL
HAVING hours >= 18
