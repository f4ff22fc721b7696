-- uses: flatten_readings
SELECT * FROM flatten_readings
