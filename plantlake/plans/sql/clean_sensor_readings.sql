SELECT DISTINCT * FROM sensor_readings WHERE reading_id IS NOT NULL
