-- uses: site_distances, daily_site_series
WITH RECURSIVE polluted AS (
    SELECT location, date, daily_mean, row_number() OVER (ORDER BY date, location) AS id
    FROM daily_site_series SEMI JOIN site_distances USING (location)
    WHERE pollutant = 'pm2_5' AND round(daily_mean, 6) > 15
),
links AS (
    SELECT a.id AS here, b.id AS there
    FROM polluted a
    JOIN site_distances d ON d.location = a.location AND distance_km <= 25
    JOIN polluted b ON b.location = d.neighbour AND abs(a.date - b.date) <= 1
),
reached(origin, id) AS (
    SELECT here, here FROM links GROUP BY here HAVING here = min(there)
    UNION
    SELECT origin, there FROM reached JOIN links ON here = id
)
SELECT
    min(date) AS first_date,
    arg_min(location, id) AS first_location,
    max(date) AS last_date,
    count(DISTINCT location) AS sites,
    count(*) AS site_days,
    max(daily_mean) AS peak_daily_mean
FROM polluted JOIN (SELECT id, min(origin) AS episode FROM reached GROUP BY id) USING (id)
GROUP BY episode
