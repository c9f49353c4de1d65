WITH filled AS (
    SELECT 'fact_production' AS fact_name, count(*) AS fact_rows, count(COLUMNS(*))
    FROM (SELECT date_sk, factory_sk, line_sk, product_sk, shift_sk, order_sk
        FROM fact_production)
    UNION ALL BY NAME
    SELECT 'fact_quality' AS fact_name, count(*) AS fact_rows, count(COLUMNS(*))
    FROM (SELECT date_sk, line_sk, product_sk, order_sk, operator_sk
        FROM fact_quality)
    UNION ALL BY NAME
    SELECT 'fact_sensor_readings' AS fact_name, count(*) AS fact_rows, count(COLUMNS(*))
    FROM (SELECT date_sk, time_sk, sensor_sk, machine_sk, line_sk
        FROM fact_sensor_readings)
    UNION ALL BY NAME
    SELECT 'fact_maintenance' AS fact_name, count(*) AS fact_rows, count(COLUMNS(*))
    FROM (SELECT date_sk, machine_sk, line_sk, maintenance_type_sk, operator_sk
        FROM fact_maintenance)
    UNION ALL BY NAME
    SELECT 'fact_alerts' AS fact_name, count(*) AS fact_rows, count(COLUMNS(*))
    FROM (SELECT date_sk, time_sk, sensor_sk, machine_sk, line_sk, alert_type_sk
        FROM fact_alerts)
)
SELECT fact_name, key_column, fact_rows, fact_rows - with_key AS orphan_rows,
    orphan_rows / nullif(fact_rows, 0) AS orphan_share
FROM filled
UNPIVOT (with_key FOR key_column IN (COLUMNS('_sk$')))
