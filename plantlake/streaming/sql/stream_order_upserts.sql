SELECT * EXCLUDE (run_at)
FROM (
    SELECT *, 'initial' AS version FROM production_orders
    UNION ALL BY NAME
    SELECT * FROM delivered_production_orders
)
WHERE order_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY run_at DESC, product_code DESC, quantity_ordered DESC, start_date DESC,
        target_end_date DESC, priority DESC, status DESC
)
