SELECT
    run_at,
    version,
    max(as_integer) FILTER (field_name = 'line_id') AS line_id,
    max(as_integer) FILTER (field_name = 'factory_id') AS factory_id,
    max(as_text) FILTER (field_name = 'line_name') AS line_name,
    max(as_text) FILTER (field_name = 'line_type') AS line_type,
    max(as_integer) FILTER (field_name = 'capacity_units_hour') AS capacity_units_hour,
    max(as_date) FILTER (field_name = 'installed_date') AS installed_date,
    max(as_text) FILTER (field_name = 'status') AS status
FROM payload_fields
WHERE table_name = 'production_lines'
GROUP BY run_at, version, payload_id, position
