-- uses: site_distances, daily_site_series
SELECT
    a.location,
    a.date,
    a.daily_mean,
    count(*) AS neighbours,
    median(b.daily_mean) AS neighbour_median,
    a.daily_mean / nullif(neighbour_median, 0) AS ratio,
    coalesce(round(ratio, 6) NOT BETWEEN 0.5 AND 2, false) AS is_outlier
FROM daily_site_series a
JOIN site_distances d ON d.location = a.location AND d.neighbour != a.location AND distance_km <= 25
JOIN daily_site_series b ON b.location = d.neighbour AND b.date = a.date AND b.pollutant = a.pollutant
WHERE a.pollutant = 'pm2_5'
GROUP BY 1, 2, 3
HAVING neighbours >= 2
