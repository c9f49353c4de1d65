SELECT
    run_at,
    version,
    max(as_integer) FILTER (field_name = 'output_id') AS output_id,
    max(as_integer) FILTER (field_name = 'order_id') AS order_id,
    max(as_integer) FILTER (field_name = 'line_id') AS line_id,
    max(as_integer) FILTER (field_name = 'shift_id') AS shift_id,
    max(as_date) FILTER (field_name = 'production_date') AS production_date,
    max(as_integer) FILTER (field_name = 'units_produced') AS units_produced,
    max(as_integer) FILTER (field_name = 'units_defective') AS units_defective,
    max(as_integer) FILTER (field_name = 'downtime_minutes') AS downtime_minutes,
    max(as_number) FILTER (field_name = 'efficiency_percentage') AS efficiency_percentage
FROM payload_fields
WHERE table_name = 'production_output'
GROUP BY run_at, version, payload_id, position
