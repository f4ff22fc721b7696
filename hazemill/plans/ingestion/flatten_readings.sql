-- uses: response_documents, response_triage
WITH accepted AS MATERIALIZED (
    SELECT response_id, d.location, range_end, doc ->> '$.coord.lon' AS lon, doc ->> '$.coord.lat' AS lat, elements
    FROM response_documents d JOIN response_triage USING (response_id)
    WHERE outcome = 'ok'
),
exploded AS (
    SELECT * EXCLUDE (elements), unnest(elements) AS element, generate_subscripts(elements, 1) AS place FROM accepted
)
SELECT
    response_id,
    (place - 1)::INT AS reading_index,
    location,
    range_end AS ingest_seq,
    lon,
    lat,
    element ->> '$.main.aqi' AS aqi,
    unnest(from_json(element -> 'components', '{
        "co": "DOUBLE", "no": "DOUBLE", "no2": "DOUBLE", "o3": "DOUBLE",
        "so2": "DOUBLE", "pm2_5": "DOUBLE", "pm10": "DOUBLE", "nh3": "DOUBLE"
    }')),
    element ->> '$.dt' AS time
FROM exploded
