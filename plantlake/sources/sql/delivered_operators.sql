SELECT
    run_at,
    version,
    max(as_integer) FILTER (field_name = 'operator_id') AS operator_id,
    max(as_text) FILTER (field_name = 'full_name') AS full_name,
    max(as_text) FILTER (field_name = 'employee_code') AS employee_code,
    max(as_text) FILTER (field_name = 'certification_level') AS certification_level,
    max(as_text) FILTER (field_name = 'role_type') AS role_type,
    max(as_date) FILTER (field_name = 'hire_date') AS hire_date
FROM payload_fields
WHERE table_name = 'operators'
GROUP BY run_at, version, payload_id, position
