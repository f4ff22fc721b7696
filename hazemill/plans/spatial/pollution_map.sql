-- uses: hourly_site_series, site_list_import
WITH bands AS (
    SELECT *, (floor((latitude + 90) / 0.05) + unnest(range(-3, 4)))::INT AS lat_cell
    FROM site_list_import
    WHERE status = 'ok'
),
cells AS (
    SELECT
        location, lat_cell, lon_cell,
        -90 + 0.05::DOUBLE * (lat_cell + 0.5) AS lat,
        -180 + 0.05::DOUBLE * (lon_cell + 0.5) AS lon,
        2 * 6371 * asin(least(1, sqrt(
            sin(radians(lat - latitude) / 2) ** 2
            + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(lon - longitude) / 2) ** 2
        ))) AS km
    FROM (SELECT *, unnest(range(7200))::INT AS lon_cell FROM bands WHERE lat_cell BETWEEN 0 AND 3599)
),
levels AS (
    SELECT location, date_trunc('month', hour_start)::DATE AS month_start, avg(pm2_5) AS level
    FROM hourly_site_series
    WHERE pm2_5 IS NOT NULL
    GROUP BY ALL
)
SELECT
    month_start, lat_cell, lon_cell,
    count(*) AS sites,
    sum(level / greatest(km, 0.1) ** 2) / sum(1 / greatest(km, 0.1) ** 2) AS pm2_5
FROM cells JOIN levels USING (location)
WHERE km <= 10
GROUP BY ALL
