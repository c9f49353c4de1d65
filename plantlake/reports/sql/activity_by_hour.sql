WITH of_readings AS (
    SELECT time_sk, count(*) AS readings, count(*) FILTER (is_anomaly) AS anomalies
    FROM fact_sensor_readings
    GROUP BY time_sk
),
of_alerts AS (
    SELECT time_sk, count(*) AS alert_count,
        count(*) FILTER (NOT acknowledged_flag) AS unacknowledged,
        count(*) FILTER (resolution_time_min >= 0) AS resolved,
        avg(resolution_time_min) FILTER (resolution_time_min >= 0) AS mean_resolution_min
    FROM fact_alerts
    GROUP BY time_sk
)
SELECT t.*, coalesce(readings, 0) AS readings, coalesce(anomalies, 0) AS anomalies,
    coalesce(alert_count, 0) AS alert_count, coalesce(unacknowledged, 0) AS unacknowledged,
    coalesce(resolved, 0) AS resolved, mean_resolution_min
FROM dim_time t
LEFT JOIN of_readings USING (time_sk)
LEFT JOIN of_alerts USING (time_sk)
