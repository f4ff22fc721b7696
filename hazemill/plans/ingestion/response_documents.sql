-- Every response with its body as JSON, or null if the call failed or the body is not one object.
SELECT
    *,
    CASE WHEN http_status < 400 AND json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS doc,
    CASE WHEN json_type(doc, '$.list') = 'ARRAY' THEN json_extract(doc, '$.list[*]') END AS elements
FROM api_responses
