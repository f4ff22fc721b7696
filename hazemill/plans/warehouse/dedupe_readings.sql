SELECT DISTINCT ON (location, lon, lat, time) *
FROM raw_readings
WHERE lon IS NOT NULL AND lat IS NOT NULL AND time IS NOT NULL
ORDER BY ingest_seq DESC, aqi DESC, co DESC, no DESC, no2 DESC, o3 DESC, so2 DESC, pm2_5 DESC, pm10 DESC, nh3 DESC
