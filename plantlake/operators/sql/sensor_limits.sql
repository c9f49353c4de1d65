SELECT sensor_id, min(min_threshold) AS lower_limit, max(max_threshold) AS upper_limit
FROM dim_sensor
GROUP BY ALL
