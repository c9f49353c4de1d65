-- The typed records of all declared tables, each as one JSON text.
SELECT table_name, version, id,
    json_merge_patch(record, '{"run_at": null, "version": null}') AS record
FROM (
    SELECT 'alerts', version, alert_id, to_json(t)
    FROM delivered_alerts t
    UNION ALL
    SELECT 'defects', version, defect_id, to_json(t)
    FROM delivered_defects t
    UNION ALL
    SELECT 'factories', version, factory_id, to_json(t)
    FROM delivered_factories t
    UNION ALL
    SELECT 'machines', version, machine_id, to_json(t)
    FROM delivered_machines t
    UNION ALL
    SELECT 'maintenance_logs', version, log_id, to_json(t)
    FROM delivered_maintenance_logs t
    UNION ALL
    SELECT 'maintenance_schedules', version, schedule_id, to_json(t)
    FROM delivered_maintenance_schedules t
    UNION ALL
    SELECT 'operators', version, operator_id, to_json(t)
    FROM delivered_operators t
    UNION ALL
    SELECT 'production_lines', version, line_id, to_json(t)
    FROM delivered_production_lines t
    UNION ALL
    SELECT 'production_orders', version, order_id, to_json(t)
    FROM delivered_production_orders t
    UNION ALL
    SELECT 'production_output', version, output_id, to_json(t)
    FROM delivered_production_output t
    UNION ALL
    SELECT 'quality_checks', version, check_id, to_json(t)
    FROM delivered_quality_checks t
    UNION ALL
    SELECT 'sensor_readings', version, reading_id, to_json(t)
    FROM delivered_sensor_readings t
    UNION ALL
    SELECT 'sensors', version, sensor_id, to_json(t)
    FROM delivered_sensors t
    UNION ALL
    SELECT 'shifts', version, shift_id, to_json(t)
    FROM delivered_shifts t
) AS typed (table_name, version, id, record)
