-- uses: hourly_values
WITH runs AS (
    SELECT
        *,
        round(value, 6) AS stuck_value,
        row_number() OVER (PARTITION BY location, pollutant, stuck_value ORDER BY hour_start) AS place
    FROM hourly_values
)
SELECT location, pollutant, min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*) AS hours, stuck_value
FROM runs
WHERE stuck_value > 0
GROUP BY location, pollutant, stuck_value, hour_start - to_hours(place)
HAVING hours >= 6
