WITH targets AS (
    SELECT lower(trim(severity)) AS severity,
        min(ack_target_min) AS acknowledge_min, min(resolve_target_min) AS resolve_min
    FROM alert_targets
    WHERE target_id IS NOT NULL
    GROUP BY 1
)
SELECT date_trunc('month', triggered_at)::DATE AS month_start,
    (SELECT min(line_id) FROM machines m WHERE m.machine_id = a.machine_id) AS line_id,
    lower(trim(a.severity)) AS severity, count(*) AS alert_count,
    if(count(acknowledge_min) = 0, NULL, count(*) FILTER (
        acknowledged_at BETWEEN triggered_at AND triggered_at + to_minutes(acknowledge_min)
    )) AS acknowledged_in_time,
    if(count(resolve_min) = 0, NULL, count(*) FILTER (
        resolved_at BETWEEN triggered_at AND triggered_at + to_minutes(resolve_min)
    )) AS resolved_in_time,
    acknowledged_in_time / alert_count AS acknowledged_share,
    resolved_in_time / alert_count AS resolved_share
FROM clean_alerts a
LEFT JOIN targets t ON t.severity = lower(trim(a.severity))
WHERE year(triggered_at) BETWEEN 2020 AND 2030
GROUP BY 1, 2, 3
