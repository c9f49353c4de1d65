SELECT DISTINCT order_id AS order_sk, * FROM production_orders WHERE order_id IS NOT NULL
