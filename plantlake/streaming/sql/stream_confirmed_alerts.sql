SELECT a.*, count(*) AS anomalies, min(reading_time) AS first_anomaly_at,
    max(reading_time) AS last_anomaly_at
FROM (SELECT DISTINCT alert_id, machine_id, triggered_at FROM clean_alerts) a
JOIN distinct_readings r
    ON r.machine_id = a.machine_id AND r.is_anomaly
    AND r.reading_time BETWEEN a.triggered_at - INTERVAL 5 MINUTES AND a.triggered_at
GROUP BY ALL
