-- uses: site_distances
SELECT
    location,
    (row_number() OVER (PARTITION BY location ORDER BY round(distance_km, 6), neighbour))::INT AS neighbour_rank,
    neighbour,
    distance_km
FROM site_distances
WHERE location != neighbour AND distance_km <= 25
QUALIFY neighbour_rank <= 3
