SELECT date_sk, line_sk, count(*) AS readings, count(*) FILTER (is_anomaly) AS anomalies,
    avg(quality_score) AS avg_quality
FROM fact_sensor_readings
WHERE date_sk BETWEEN 20250101 AND 20250107
GROUP BY ALL
