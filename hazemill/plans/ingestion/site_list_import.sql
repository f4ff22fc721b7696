WITH positions AS (
    SELECT
        location,
        count(*) AS listed_rows,
        list(DISTINCT [latitude, longitude])
            FILTER (latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180) AS usable
    FROM sites
    WHERE location IS NOT NULL
    GROUP BY ALL
)
SELECT
    location,
    listed_rows,
    CASE coalesce(len(usable), 0) WHEN 0 THEN 'no_position' WHEN 1 THEN 'ok' ELSE 'conflict' END AS status,
    if(status = 'ok', usable[1][1], NULL) AS latitude,
    if(status = 'ok', usable[1][2], NULL) AS longitude
FROM positions
