-- The first column stands for any unique number.
SELECT row_number() OVER () AS alert_sk, d.date_sk, hour(a.triggered_at)::INT AS time_sk,
    s.sensor_sk, m.machine_sk, l.line_sk, t.alert_type_sk,
    (floor(epoch(a.resolved_at)) - floor(epoch(a.triggered_at))) / 60 AS resolution_time_min,
    a.acknowledged_at IS NOT NULL AS acknowledged_flag, a.severity AS severity_level
FROM clean_alerts a
LEFT JOIN dim_date d ON d.date_actual = a.triggered_at::DATE
LEFT JOIN dim_sensor s ON s.sensor_id = a.sensor_id
LEFT JOIN dim_machine m ON m.machine_id = a.machine_id
LEFT JOIN dim_production_line l ON l.line_id = m.line_id
LEFT JOIN dim_alert_type t ON t.alert_type_name = a.alert_type AND t.severity_level = a.severity
