SELECT
    run_at,
    version,
    max(as_integer) FILTER (field_name = 'check_id') AS check_id,
    max(as_integer) FILTER (field_name = 'order_id') AS order_id,
    max(as_integer) FILTER (field_name = 'line_id') AS line_id,
    max(as_integer) FILTER (field_name = 'inspector_id') AS inspector_id,
    max(as_date) FILTER (field_name = 'check_date') AS check_date,
    max(as_text) FILTER (field_name = 'result') AS result,
    max(as_integer) FILTER (field_name = 'defects_found') AS defects_found,
    max(as_integer) FILTER (field_name = 'sample_size') AS sample_size,
    max(as_text) FILTER (field_name = 'notes') AS notes
FROM payload_fields
WHERE table_name = 'quality_checks'
GROUP BY run_at, version, payload_id, position
