-- One row per gold table, empty or not, with the names of its columns.
SELECT * FROM (
    SELECT 'dim_date', list(column_name) FROM (DESCRIBE FROM dim_date)
    UNION ALL
    SELECT 'dim_time', list(column_name) FROM (DESCRIBE FROM dim_time)
    UNION ALL
    SELECT 'dim_factory', list(column_name) FROM (DESCRIBE FROM dim_factory)
    UNION ALL
    SELECT 'dim_production_line', list(column_name) FROM (DESCRIBE FROM dim_production_line)
    UNION ALL
    SELECT 'dim_machine', list(column_name) FROM (DESCRIBE FROM dim_machine)
    UNION ALL
    SELECT 'dim_sensor', list(column_name) FROM (DESCRIBE FROM dim_sensor)
    UNION ALL
    SELECT 'dim_shift', list(column_name) FROM (DESCRIBE FROM dim_shift)
    UNION ALL
    SELECT 'dim_operator', list(column_name) FROM (DESCRIBE FROM dim_operator)
    UNION ALL
    SELECT 'dim_order', list(column_name) FROM (DESCRIBE FROM dim_order)
    UNION ALL
    SELECT 'dim_product', list(column_name) FROM (DESCRIBE FROM dim_product)
    UNION ALL
    SELECT 'dim_alert_type', list(column_name) FROM (DESCRIBE FROM dim_alert_type)
    UNION ALL
    SELECT 'dim_maintenance_type', list(column_name) FROM (DESCRIBE FROM dim_maintenance_type)
    UNION ALL
    SELECT 'fact_production', list(column_name) FROM (DESCRIBE FROM fact_production)
    UNION ALL
    SELECT 'fact_quality', list(column_name) FROM (DESCRIBE FROM fact_quality)
    UNION ALL
    SELECT 'fact_sensor_readings', list(column_name) FROM (DESCRIBE FROM fact_sensor_readings)
    UNION ALL
    SELECT 'fact_maintenance', list(column_name) FROM (DESCRIBE FROM fact_maintenance)
    UNION ALL
    SELECT 'fact_alerts', list(column_name) FROM (DESCRIBE FROM fact_alerts)
) AS gold (table_name, column_names)
-- Shifts come only through the API. If they never did, what needs them is skipped.
WHERE table_name NOT IN ('dim_shift', 'fact_production') OR EXISTS (SELECT 1 FROM newest_shifts)
