-- The non-null values of the hourly series, in long format.
-- uses: hourly_site_series
SELECT location, pollutant, hour_start, value
FROM hourly_site_series UNPIVOT (value FOR pollutant IN (co, no, no2, o3, so2, pm2_5, pm10, nh3))
