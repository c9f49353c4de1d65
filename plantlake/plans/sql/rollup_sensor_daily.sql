SELECT date_sk, sensor_sk, machine_sk, line_sk, count(*) AS readings, count(value) AS value_count,
    count(*) FILTER (is_anomaly) AS anomalies, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS avg_value, avg(quality_score) AS avg_quality
FROM fact_sensor_readings
GROUP BY ALL
