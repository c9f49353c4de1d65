SELECT
    run_at,
    version,
    max(as_integer) FILTER (field_name = 'log_id') AS log_id,
    max(as_integer) FILTER (field_name = 'machine_id') AS machine_id,
    max(as_text) FILTER (field_name = 'performed_by') AS performed_by,
    max(as_text) FILTER (field_name = 'maintenance_type') AS maintenance_type,
    max(as_date) FILTER (field_name = 'performed_date') AS performed_date,
    max(as_number) FILTER (field_name = 'downtime_hours') AS downtime_hours,
    max(as_text) FILTER (field_name = 'parts_replaced') AS parts_replaced,
    max(as_number) FILTER (field_name = 'cost') AS cost
FROM payload_fields
WHERE table_name = 'maintenance_logs'
GROUP BY run_at, version, payload_id, position
