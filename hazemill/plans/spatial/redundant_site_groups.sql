-- uses: site_distances, daily_site_series
WITH RECURSIVE linked AS (
    SELECT d.location, d.neighbour
    FROM site_distances d
    JOIN daily_site_series a ON a.location = d.location AND a.pollutant = 'pm2_5'
    JOIN daily_site_series b ON b.location = d.neighbour AND b.pollutant = 'pm2_5' AND a.date = b.date
    WHERE d.location != d.neighbour AND distance_km <= 10
    GROUP BY 1, 2
    HAVING count(*) >= 7 AND round(corr(a.daily_mean, b.daily_mean), 6) >= 0.9
        AND max(a.daily_mean) - min(a.daily_mean) > 1e-11 AND max(b.daily_mean) - min(b.daily_mean) > 1e-11
),
reached(location, member) AS (
    SELECT DISTINCT location, location FROM site_distances
    UNION
    SELECT r.location, neighbour FROM reached r JOIN linked l ON l.location = member
)
SELECT
    location,
    min(member) AS group_name,
    count(*) AS group_size,
    (SELECT count(*) FROM linked l WHERE l.location = r.location) AS links
FROM reached r
GROUP BY location
