-- The distance between every two placed sites that may be within 25 km, a site and itself included.
-- uses: site_list_import
SELECT
    a.location,
    b.location AS neighbour,
    2 * 6371 * asin(least(1, sqrt(
        sin(radians(a.latitude - b.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ** 2
    ))) AS distance_km
FROM site_list_import a JOIN site_list_import b ON b.latitude BETWEEN a.latitude - 0.25 AND a.latitude + 0.25
