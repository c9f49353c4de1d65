SELECT
    run_at,
    version,
    max(as_integer) FILTER (field_name = 'machine_id') AS machine_id,
    max(as_integer) FILTER (field_name = 'line_id') AS line_id,
    max(as_text) FILTER (field_name = 'machine_name') AS machine_name,
    max(as_text) FILTER (field_name = 'machine_type') AS machine_type,
    max(as_text) FILTER (field_name = 'manufacturer') AS manufacturer,
    max(as_text) FILTER (field_name = 'model') AS model,
    max(as_text) FILTER (field_name = 'serial_number') AS serial_number,
    max(as_date) FILTER (field_name = 'installation_date') AS installation_date,
    max(as_number) FILTER (field_name = 'operating_hours') AS operating_hours,
    max(as_flag) FILTER (field_name = 'is_active') AS is_active
FROM payload_fields
WHERE table_name = 'machines'
GROUP BY run_at, version, payload_id, position
