-- uses: daily_site_series
SELECT
    location, a.date, pollutant,
    a.daily_mean AS current_mean,
    b.daily_mean AS previous_mean,
    100 * (current_mean - previous_mean) / nullif(current_mean, 0) AS pct_change,
    100 * (current_mean - previous_mean) / nullif(previous_mean, 0) AS pct_of_previous
FROM daily_site_series a JOIN daily_site_series b USING (location, pollutant)
WHERE b.date = (a.date - INTERVAL 1 YEAR)::DATE
