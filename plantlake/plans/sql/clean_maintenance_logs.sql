SELECT * REPLACE (coalesce(parts_replaced, 'No parts replaced') AS parts_replaced)
FROM (SELECT DISTINCT * FROM maintenance_logs WHERE log_id IS NOT NULL)
