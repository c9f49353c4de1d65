SELECT alert_type_name, severity_level, count(*) AS alert_count,
    avg(resolution_time_min) AS mean_resolution_min
FROM fact_alerts
JOIN dim_alert_type USING (alert_type_sk, severity_level)
WHERE date_sk // 10000 = 2025
GROUP BY ALL
ORDER BY mean_resolution_min DESC NULLS LAST
