-- uses: hourly_site_series
WITH cells AS (
    SELECT
        location,
        hour_start,
        unnest(range(8)) AS place,
        unnest(['co', 'no', 'no2', 'o3', 'so2', 'pm2_5', 'pm10', 'nh3']) AS pollutant,
        unnest([co, no, no2, o3, so2, pm2_5, pm10, nh3]) AS value
    FROM hourly_site_series
),
paired AS (
    SELECT
        location, a.pollutant AS pollutant_a, b.pollutant AS pollutant_b,
        a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
    FROM cells a JOIN cells b USING (location, hour_start)
    WHERE a.place < b.place
)
SELECT
    location, pollutant_a, pollutant_b,
    count(x) AS shared_hours,
    CASE WHEN count(x) >= 24 AND max(x) - min(x) > 1e-11 AND max(y) - min(y) > 1e-11 THEN corr(x, y) END AS correlation
FROM paired
GROUP BY ALL
