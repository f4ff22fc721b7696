-- uses: valid_values
SELECT
    location,
    year(measurement_time)::INT AS calendar_year,
    pollutant,
    count(*) AS readings,
    quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.9) AS p90,
    quantile_cont(value, 0.98) AS p98,
    max(value) AS max_value
FROM valid_values
GROUP BY ALL
