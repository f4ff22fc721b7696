-- uses: response_documents
WITH members AS (
    SELECT response_id, unnest(json_type(doc, ['$.coord.lon', '$.coord.lat'])) AS kind
    FROM response_documents
    WHERE len(elements) > 0
    UNION ALL
    SELECT response_id, unnest(json_type(element, [
        '$.dt', '$.main.aqi', '$.components.co', '$.components.no', '$.components.no2', '$.components.o3',
        '$.components.so2', '$.components.pm2_5', '$.components.pm10', '$.components.nh3'
    ]))
    FROM (SELECT response_id, coalesce(unnest(elements), 'null') AS element FROM response_documents)
),
verdicts AS (
    SELECT response_id, bool_or(kind IS NULL OR kind NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS incomplete
    FROM members
    GROUP BY ALL
)
SELECT
    response_id,
    location,
    CASE
        WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
        WHEN doc IS NULL THEN 'malformed'
        WHEN elements IS NULL THEN 'no_list'
        WHEN incomplete THEN 'missing_field'
        ELSE 'ok'
    END AS outcome,
    if(outcome = 'ok', len(elements), 0) AS readings
FROM response_documents LEFT JOIN verdicts USING (response_id)
