WITH calls AS (
    SELECT
        *,
        coalesce(http_status < 400, false) AS succeeded,
        (row_number() OVER (PARTITION BY request_id ORDER BY fetched_at, response_id))::INT AS attempts
    FROM api_responses
)
SELECT
    request_id, attempts, response_id, location, range_start, range_end, http_status, succeeded,
    strlen(body) AS body_bytes,
    md5(body) AS body_md5
FROM calls
WHERE attempts <= 2
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY (attempts = 1 AND succeeded) DESC, attempts DESC) = 1
