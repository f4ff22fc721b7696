-- uses: daily_site_series
SELECT
    location,
    pollutant,
    count(DISTINCT a.date) + 1 AS days,
    min(a.date) AS first_date,
    max(b.date) AS last_date,
    365.25 * median((b.daily_mean - a.daily_mean) / (b.date - a.date)) AS slope_per_year
FROM daily_site_series a JOIN daily_site_series b USING (location, pollutant)
WHERE a.date < b.date
GROUP BY ALL
HAVING days >= 10
