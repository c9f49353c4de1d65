SELECT * FROM fact_sensor_readings
