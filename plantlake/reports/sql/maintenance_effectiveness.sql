WITH visits AS (
    SELECT DISTINCT machine_id, performed_date, maintenance_type FROM clean_maintenance_logs
    WHERE machine_id IS NOT NULL AND performed_date IS NOT NULL
),
pairs AS (
    SELECT *, reading_time::DATE - performed_date AS days_after
    FROM visits
    LEFT JOIN distinct_readings USING (machine_id)
)
SELECT machine_id, performed_date, maintenance_type,
    count(*) FILTER (days_after BETWEEN -7 AND -1) AS readings_before,
    count(*) FILTER (days_after BETWEEN -7 AND -1 AND is_anomaly) AS anomalies_before,
    count(*) FILTER (days_after BETWEEN 1 AND 7) AS readings_after,
    count(*) FILTER (days_after BETWEEN 1 AND 7 AND is_anomaly) AS anomalies_after,
    if(
        readings_before > 0 AND readings_after > 0,
        anomalies_after * readings_before < anomalies_before * readings_after,
        NULL
    ) AS improved
FROM pairs
GROUP BY 1, 2, 3
