-- uses: hourly_values
SELECT
    pollutant,
    ['site_month', 'site', 'month', 'total'][grouping(location, month_start) + 1] AS level,
    location,
    month_start,
    count(*) AS site_hours,
    count(DISTINCT location) AS sites,
    avg(value) AS mean_value,
    min(value) AS min_value,
    max(value) AS max_value
FROM (SELECT *, date_trunc('month', hour_start)::DATE AS month_start FROM hourly_values)
GROUP BY pollutant, CUBE (location, month_start)
