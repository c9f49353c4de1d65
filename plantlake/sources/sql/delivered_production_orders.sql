SELECT
    run_at,
    version,
    max(as_integer) FILTER (field_name = 'order_id') AS order_id,
    max(as_text) FILTER (field_name = 'product_code') AS product_code,
    max(as_integer) FILTER (field_name = 'quantity_ordered') AS quantity_ordered,
    max(as_date) FILTER (field_name = 'start_date') AS start_date,
    max(as_date) FILTER (field_name = 'target_end_date') AS target_end_date,
    max(as_text) FILTER (field_name = 'priority') AS priority,
    max(as_text) FILTER (field_name = 'status') AS status
FROM payload_fields
WHERE table_name = 'production_orders'
GROUP BY run_at, version, payload_id, position
