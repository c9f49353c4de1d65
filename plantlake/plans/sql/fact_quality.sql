-- The first column stands for any unique number.
SELECT row_number() OVER () AS quality_sk, d.date_sk, l.line_sk, p.product_sk, o.order_sk,
    i.operator_sk, c.sample_size, c.defects_found,
    if(c.sample_size > 0, c.defects_found / c.sample_size * 100, 0) AS defect_rate_pct,
    coalesce(lower(c.result) = 'pass', false) AS check_passed
FROM clean_quality_checks c
LEFT JOIN dim_date d ON d.date_actual = c.check_date
LEFT JOIN dim_production_line l ON l.line_id = c.line_id
LEFT JOIN dim_order o ON o.order_id = c.order_id
LEFT JOIN dim_operator i ON i.operator_id = c.inspector_id
LEFT JOIN dim_product p ON p.product_code = o.product_code
