SELECT sensor_id, line_id, dim_machine.machine_name, count(*) AS anomaly_count,
    avg(quality_score) AS avg_quality
FROM fact_sensor_readings
JOIN dim_sensor USING (sensor_sk)
JOIN dim_machine USING (machine_sk)
WHERE is_anomaly AND date_sk // 10000 = 2025
GROUP BY ALL
ORDER BY anomaly_count DESC, 1, 2 NULLS FIRST, 3 NULLS FIRST
LIMIT 50
