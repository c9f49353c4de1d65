WITH raw (table_name, id, record) AS (
    SELECT 'alerts', alert_id, to_json(t) FROM alerts t
    UNION ALL
    SELECT 'defects', defect_id, to_json(t) FROM newest_defects t
    UNION ALL
    SELECT 'factories', factory_id, to_json(t) FROM factories t
    UNION ALL
    SELECT 'machines', machine_id, to_json(t) FROM machines t
    UNION ALL
    SELECT 'maintenance_logs', log_id, to_json(t) FROM maintenance_logs t
    UNION ALL
    SELECT 'maintenance_schedules', schedule_id, to_json(t) FROM newest_maintenance_schedules t
    UNION ALL
    SELECT 'operators', operator_id, to_json(t) FROM operators t
    UNION ALL
    SELECT 'production_lines', line_id, to_json(t) FROM production_lines t
    UNION ALL
    SELECT 'production_orders', order_id, to_json(t) FROM production_orders t
    UNION ALL
    SELECT 'production_output', output_id, to_json(t) FROM production_output t
    UNION ALL
    SELECT 'quality_checks', check_id, to_json(t) FROM quality_checks t
    UNION ALL
    SELECT 'sensor_readings', reading_id, to_json(t) FROM sensor_readings t
    UNION ALL
    SELECT 'sensors', sensor_id, to_json(t) FROM sensors t
    UNION ALL
    SELECT 'shifts', shift_id, to_json(t) FROM newest_shifts t
),
silver (table_name, cells) AS (
    SELECT 'alerts', [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM clean_alerts
    UNION ALL
    SELECT 'defects', [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM clean_defects
    UNION ALL
    SELECT 'factories', [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM (SELECT DISTINCT * FROM factories WHERE factory_id IS NOT NULL)
    UNION ALL
    SELECT 'machines', [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM (SELECT DISTINCT * FROM machines WHERE machine_id IS NOT NULL)
    UNION ALL
    SELECT 'maintenance_logs', [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM clean_maintenance_logs
    UNION ALL
    SELECT 'maintenance_schedules', [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM (SELECT DISTINCT * FROM newest_maintenance_schedules WHERE schedule_id IS NOT NULL)
    UNION ALL
    SELECT 'operators', [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM (SELECT DISTINCT * FROM operators WHERE operator_id IS NOT NULL)
    UNION ALL
    SELECT 'production_lines', [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM (SELECT DISTINCT * FROM production_lines WHERE line_id IS NOT NULL)
    UNION ALL
    SELECT 'production_orders', [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM (SELECT DISTINCT * FROM production_orders WHERE order_id IS NOT NULL)
    UNION ALL
    SELECT 'production_output', [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM (SELECT DISTINCT * FROM production_output WHERE output_id IS NOT NULL)
    UNION ALL
    SELECT 'quality_checks', [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM clean_quality_checks
    UNION ALL
    SELECT 'sensor_readings', [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM (SELECT DISTINCT * FROM sensor_readings WHERE reading_id IS NOT NULL)
    UNION ALL
    SELECT 'sensors', [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM (SELECT DISTINCT * FROM sensors WHERE sensor_id IS NOT NULL)
    UNION ALL
    SELECT 'shifts', [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM (SELECT DISTINCT * FROM newest_shifts WHERE shift_id IS NOT NULL)
),
raw_counts AS (
    SELECT table_name, count(*) AS raw_rows, count(*) - count(DISTINCT record) AS repeated_rows,
        count(DISTINCT record) FILTER (id IS NULL) AS null_id_rows
    FROM raw
    GROUP BY ALL
),
silver_counts AS (
    SELECT table_name, count(*) AS silver_rows,
        sum(len(cells) - list_count(cells))::BIGINT AS null_cells
    FROM silver
    GROUP BY ALL
)
SELECT raw_counts.*, coalesce(silver_rows, 0) AS silver_rows, coalesce(null_cells, 0) AS null_cells
FROM raw_counts
LEFT JOIN silver_counts USING (table_name)
