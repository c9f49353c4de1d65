WITH both_facts AS (
    SELECT date_sk, line_sk, time_sk, is_anomaly, false AS is_alert FROM fact_sensor_readings
    UNION ALL
    SELECT date_sk, line_sk, time_sk, NULL, true FROM fact_alerts
),
bands AS (
    SELECT line_sk, time_of_day, is_peak_hour, count(*) FILTER (NOT is_alert) AS readings,
        count(*) FILTER (is_anomaly) AS anomalies, count(*) FILTER (is_alert) AS alert_count
    FROM both_facts
    JOIN dim_time USING (time_sk)
    WHERE date_sk IS NOT NULL AND line_sk IS NOT NULL
    GROUP BY ALL
)
SELECT *, anomalies / nullif(readings, 0) AS anomaly_share,
    alert_count / nullif(sum(alert_count) OVER (PARTITION BY line_sk), 0) AS share_of_line_alerts
FROM bands
