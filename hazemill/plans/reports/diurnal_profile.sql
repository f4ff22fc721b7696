-- uses: hourly_values
SELECT
    location,
    pollutant,
    if(isodow(hour_start) > 5, 'weekend', 'weekday') AS day_type,
    hour(hour_start)::INT AS hour_of_day,
    count(*) AS hours,
    avg(value) AS mean_value,
    avg(value) / nullif(any_value(overall), 0) AS relative_level
FROM (SELECT *, avg(value) OVER (PARTITION BY location, pollutant) AS overall FROM hourly_values)
GROUP BY ALL
