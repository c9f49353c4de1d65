SELECT (row_number() OVER (ORDER BY product_code NULLS FIRST))::INT AS product_sk, product_code,
    product_code AS product_name, 'units' AS unit_of_measure, 'medium' AS priority_default
FROM (SELECT DISTINCT product_code FROM dim_order)
