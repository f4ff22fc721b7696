-- uses: response_documents
WITH listed AS (SELECT response_id, unnest(elements) AS element FROM response_documents),
objects(response_id, level, content, known) AS (
    SELECT response_id, 'top', doc, ['coord', 'list'] FROM response_documents
    UNION ALL
    SELECT response_id, 'reading', element, ['main', 'components', 'dt'] FROM listed
    UNION ALL
    SELECT response_id, 'components', element -> 'components', ['co', 'no', 'no2', 'o3', 'so2', 'pm2_5', 'pm10', 'nh3']
    FROM listed
),
members AS (SELECT response_id, level, known, unnest(list_distinct(json_keys(content))) AS member_name FROM objects)
SELECT
    level,
    member_name,
    count(*) AS occurrences,
    count(DISTINCT response_id) AS responses,
    count(DISTINCT location) AS locations,
    make_timestamp(epoch_us(min(fetched_at))) AS first_seen,
    make_timestamp(epoch_us(max(fetched_at))) AS last_seen
FROM members JOIN api_responses USING (response_id)
WHERE NOT list_contains(known, member_name)
GROUP BY ALL
