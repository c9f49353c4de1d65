SELECT sensor_id, date_trunc('hour', reading_time) AS hour_start, count(*) AS readings,
    count(*) FILTER (is_anomaly) AS anomalies, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS avg_value
FROM timed_readings
WHERE sensor_id IS NOT NULL
GROUP BY ALL
