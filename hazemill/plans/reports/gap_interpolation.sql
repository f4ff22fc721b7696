-- uses: hourly_values
WITH spans AS (
    SELECT
        *,
        lead(value) OVER in_order AS next_value,
        date_diff('hour', hour_start, lead(hour_start) OVER in_order) AS steps
    FROM hourly_values
    WINDOW in_order AS (PARTITION BY location, pollutant ORDER BY hour_start)
)
SELECT
    location,
    pollutant,
    hour_start + to_hours(step) AS hour_start,
    value + (next_value - value) * step / steps AS filled_value,
    (steps - 1)::INT AS gap_hours
FROM (SELECT *, unnest(range(1, steps)) AS step FROM spans WHERE steps BETWEEN 2 AND 7)
