SELECT
    run_at,
    version,
    max(as_integer) FILTER (field_name = 'defect_id') AS defect_id,
    max(as_integer) FILTER (field_name = 'order_id') AS order_id,
    max(as_text) FILTER (field_name = 'defect_type') AS defect_type,
    max(as_text) FILTER (field_name = 'corrective_action') AS corrective_action
FROM payload_fields
WHERE table_name = 'defects'
GROUP BY run_at, version, payload_id, position
