SELECT
    * REPLACE (
        coalesce(acknowledged_at, resolved_at) AS acknowledged_at,
        coalesce(resolved_by, 'unknown') AS resolved_by
    ),
    CASE
        WHEN resolved_at IS NOT NULL THEN 'resolved'
        WHEN acknowledged_at IS NOT NULL THEN 'acknowledged'
        ELSE 'pending'
    END AS alert_status
FROM (SELECT DISTINCT * FROM alerts WHERE alert_id IS NOT NULL)
