-- uses: typed_copies
WITH poor AS (
    SELECT location, measurement_time AS moment, max(aqi) AS aqi
    FROM typed_copies
    WHERE aqi IN (4, 5) AND measurement_time IS NOT NULL
    GROUP BY ALL
),
openings AS (
    SELECT location, moment FROM poor
    QUALIFY count(*) OVER (PARTITION BY location ORDER BY moment RANGE INTERVAL 3 HOUR PRECEDING) = 1
)
SELECT p.location, o.moment AS first_time, max(p.moment) AS last_time, max(aqi) AS worst_aqi
FROM poor p ASOF JOIN openings o ON p.location = o.location AND p.moment >= o.moment
GROUP BY ALL
