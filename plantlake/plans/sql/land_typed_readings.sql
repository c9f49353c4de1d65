SELECT * EXCLUDE (run_at) FROM delivered_sensor_readings
