WITH leads AS (
    SELECT alert_type, severity, (
        SELECT min(g.performed_date) FROM clean_maintenance_logs g
        WHERE g.machine_id = a.machine_id AND g.maintenance_type = 'corrective'
            AND g.performed_date - a.triggered_at::DATE BETWEEN 1 AND 7
    ) - triggered_at::DATE AS lead_days
    FROM clean_alerts a
    WHERE machine_id IS NOT NULL AND triggered_at IS NOT NULL
)
SELECT alert_type, severity, count(*) AS alert_count, count(lead_days) AS followed,
    count(lead_days) / count(*) AS followed_share, avg(lead_days) AS mean_lead_days
FROM leads
GROUP BY ALL
