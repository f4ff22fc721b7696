WITH windowed AS (
    SELECT
        http_status,
        time_bucket(INTERVAL 5 MINUTE, make_timestamp(epoch_us(fetched_at))) - to_minutes(unnest([0, 5, 10]))
            AS window_start
    FROM api_responses
)
SELECT
    window_start,
    count(*) AS calls,
    count(*) FILTER (http_status IS NULL OR http_status >= 400) AS failed,
    count(*) FILTER (http_status = 429) AS rate_limited,
    count(*) FILTER (http_status IS NULL) AS unanswered,
    failed / calls AS failure_rate
FROM windowed
GROUP BY window_start
