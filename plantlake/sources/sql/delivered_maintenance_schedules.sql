SELECT
    run_at,
    version,
    max(as_integer) FILTER (field_name = 'schedule_id') AS schedule_id,
    max(as_integer) FILTER (field_name = 'machine_id') AS machine_id,
    max(as_text) FILTER (field_name = 'maintenance_type') AS maintenance_type,
    max(as_date) FILTER (field_name = 'scheduled_date') AS scheduled_date
FROM payload_fields
WHERE table_name = 'maintenance_schedules'
GROUP BY run_at, version, payload_id, position
