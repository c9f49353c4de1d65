SELECT reading_id, sensor_id, machine_id, reading_time, value,
    if(value > upper_limit, 'high', 'low') AS side,
    if(value > upper_limit, upper_limit, lower_limit) AS limit_value
FROM distinct_readings
JOIN sensor_limits USING (sensor_id)
WHERE value > upper_limit OR value < lower_limit
