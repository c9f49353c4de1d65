SELECT
    run_at,
    version,
    max(as_integer) FILTER (field_name = 'alert_id') AS alert_id,
    max(as_integer) FILTER (field_name = 'sensor_id') AS sensor_id,
    max(as_integer) FILTER (field_name = 'machine_id') AS machine_id,
    max(as_text) FILTER (field_name = 'alert_type') AS alert_type,
    max(as_text) FILTER (field_name = 'severity') AS severity,
    max(as_time) FILTER (field_name = 'triggered_at') AS triggered_at,
    max(as_time) FILTER (field_name = 'acknowledged_at') AS acknowledged_at,
    max(as_time) FILTER (field_name = 'resolved_at') AS resolved_at,
    max(as_text) FILTER (field_name = 'resolved_by') AS resolved_by
FROM payload_fields
WHERE table_name = 'alerts'
GROUP BY run_at, version, payload_id, position
