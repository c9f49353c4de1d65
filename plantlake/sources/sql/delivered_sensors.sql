SELECT
    run_at,
    version,
    max(as_integer) FILTER (field_name = 'sensor_id') AS sensor_id,
    max(as_text) FILTER (field_name = 'sensor_name') AS sensor_name,
    max(as_text) FILTER (field_name = 'sensor_type') AS sensor_type,
    max(as_text) FILTER (field_name = 'unit') AS unit,
    max(as_number) FILTER (field_name = 'min_threshold') AS min_threshold,
    max(as_number) FILTER (field_name = 'max_threshold') AS max_threshold,
    max(as_text) FILTER (field_name = 'machine_name') AS machine_name,
    max(as_flag) FILTER (field_name = 'is_active') AS is_active
FROM payload_fields
WHERE table_name = 'sensors'
GROUP BY run_at, version, payload_id, position
