-- The first column stands for any unique number.
SELECT row_number() OVER () AS maintenance_sk, d.date_sk, m.machine_sk, l.line_sk,
    t.maint_type_sk AS maintenance_type_sk, o.operator_sk, g.cost AS cost_amount, g.downtime_hours,
    coalesce(g.downtime_hours, 0) AS labor_hours
FROM clean_maintenance_logs g
LEFT JOIN dim_date d ON d.date_actual = g.performed_date
LEFT JOIN dim_machine m ON m.machine_id = g.machine_id
LEFT JOIN dim_production_line l ON l.line_id = m.line_id
LEFT JOIN dim_maintenance_type t ON t.maint_type_name = g.maintenance_type
LEFT JOIN dim_operator o
    ON o.operator_id = try_cast(regexp_extract(g.performed_by, '[0-9]+') AS BIGINT)
