-- uses: stage_readings, site_list_import
SELECT
    location, lon, lat,
    2 * 6371 * asin(least(1, sqrt(
        sin(radians(lat - latitude) / 2) ** 2
        + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(lon - longitude) / 2) ** 2
    ))) AS distance_km,
    count(*) AS readings,
    min(measurement_time) AS first_time,
    max(measurement_time) AS last_time
FROM stage_readings JOIN site_list_import USING (location)
WHERE status = 'ok' AND abs(lat) <= 90 AND abs(lon) <= 180
GROUP BY ALL
HAVING distance_km > 1
