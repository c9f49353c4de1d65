SELECT
    run_at,
    version,
    max(as_integer) FILTER (field_name = 'shift_id') AS shift_id,
    max(as_text) FILTER (field_name = 'shift_name') AS shift_name,
    max(as_text) FILTER (field_name = 'start_time') AS start_time,
    max(as_text) FILTER (field_name = 'end_time') AS end_time,
    max(as_integer) FILTER (field_name = 'shift_duration_hrs') AS shift_duration_hrs
FROM payload_fields
WHERE table_name = 'shifts'
GROUP BY run_at, version, payload_id, position
