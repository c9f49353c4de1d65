-- The first column stands for any unique number.
SELECT row_number() OVER () AS production_sk, d.date_sk, f.factory_sk, l.line_sk, p.product_sk,
    s.shift_sk, k.order_sk, o.units_produced, o.units_defective, o.downtime_minutes,
    o.efficiency_percentage, v.quantity_ordered AS target_units,
    if(o.units_produced > 0, (480 - o.downtime_minutes) / o.units_produced, NULL) AS cycle_time_avg
FROM clean_production_output o
LEFT JOIN dim_order v ON v.order_id = o.order_id
LEFT JOIN dim_date d ON d.date_actual = o.production_date
LEFT JOIN (SELECT DISTINCT shift_sk FROM dim_shift) s ON s.shift_sk = o.shift_id
LEFT JOIN dim_product p ON p.product_code = v.product_code
LEFT JOIN dim_order k ON k.order_id = o.order_id
LEFT JOIN dim_production_line l ON l.line_id = o.line_id
LEFT JOIN dim_factory f ON f.factory_id = l.factory_id
