-- One row per row of each gold table, with its values as a list of texts.
SELECT * FROM (
    SELECT 'dim_date', [UNPACK(COLUMNS(*)::VARCHAR)] FROM dim_date
    UNION ALL
    SELECT 'dim_time', [UNPACK(COLUMNS(*)::VARCHAR)] FROM dim_time
    UNION ALL
    SELECT 'dim_factory', [UNPACK(COLUMNS(*)::VARCHAR)] FROM dim_factory
    UNION ALL
    SELECT 'dim_production_line', [UNPACK(COLUMNS(*)::VARCHAR)] FROM dim_production_line
    UNION ALL
    SELECT 'dim_machine', [UNPACK(COLUMNS(*)::VARCHAR)] FROM dim_machine
    UNION ALL
    SELECT 'dim_sensor', [UNPACK(COLUMNS(*)::VARCHAR)] FROM dim_sensor
    UNION ALL
    SELECT 'dim_shift', [UNPACK(COLUMNS(*)::VARCHAR)] FROM dim_shift
    UNION ALL
    SELECT 'dim_operator', [UNPACK(COLUMNS(*)::VARCHAR)] FROM dim_operator
    UNION ALL
    SELECT 'dim_order', [UNPACK(COLUMNS(*)::VARCHAR)] FROM dim_order
    UNION ALL
    SELECT 'dim_product', [UNPACK(COLUMNS(*)::VARCHAR)] FROM dim_product
    UNION ALL
    SELECT 'dim_alert_type', [UNPACK(COLUMNS(*)::VARCHAR)] FROM dim_alert_type
    UNION ALL
    SELECT 'dim_maintenance_type', [UNPACK(COLUMNS(*)::VARCHAR)] FROM dim_maintenance_type
    UNION ALL
    SELECT 'fact_production', [UNPACK(COLUMNS(*)::VARCHAR)] FROM fact_production
    UNION ALL
    SELECT 'fact_quality', [UNPACK(COLUMNS(*)::VARCHAR)] FROM fact_quality
    UNION ALL
    SELECT 'fact_sensor_readings', [UNPACK(COLUMNS(*)::VARCHAR)] FROM fact_sensor_readings
    UNION ALL
    SELECT 'fact_maintenance', [UNPACK(COLUMNS(*)::VARCHAR)] FROM fact_maintenance
    UNION ALL
    SELECT 'fact_alerts', [UNPACK(COLUMNS(*)::VARCHAR)] FROM fact_alerts
) AS gold (table_name, cells)
