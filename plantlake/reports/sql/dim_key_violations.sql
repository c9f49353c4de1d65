SELECT dimension, natural_key, count(*) AS row_count
FROM (
    SELECT 'dim_factory', factory_id FROM dim_factory
    UNION ALL SELECT 'dim_production_line', line_id FROM dim_production_line
    UNION ALL SELECT 'dim_machine', machine_id FROM dim_machine
    UNION ALL SELECT 'dim_sensor', sensor_id FROM dim_sensor
    UNION ALL SELECT 'dim_shift', shift_id FROM dim_shift
    UNION ALL SELECT 'dim_operator', operator_id FROM dim_operator
    UNION ALL SELECT 'dim_order', order_id FROM dim_order
) AS members (dimension, natural_key)
GROUP BY ALL
HAVING count(*) > 1
