SELECT
    run_at,
    version,
    max(as_integer) FILTER (field_name = 'reading_id') AS reading_id,
    max(as_integer) FILTER (field_name = 'sensor_id') AS sensor_id,
    max(as_integer) FILTER (field_name = 'machine_id') AS machine_id,
    max(as_text) FILTER (field_name = 'timestamp') AS timestamp,
    max(as_number) FILTER (field_name = 'value') AS value,
    max(as_text) FILTER (field_name = 'unit') AS unit,
    max(as_integer) FILTER (field_name = 'quality_score') AS quality_score,
    max(as_flag) FILTER (field_name = 'is_anomaly') AS is_anomaly
FROM payload_fields
WHERE table_name = 'sensor_readings'
GROUP BY run_at, version, payload_id, position
