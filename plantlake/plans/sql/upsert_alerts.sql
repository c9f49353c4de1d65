WITH deliveries AS (
    SELECT *, 'initial' AS version FROM alerts
    UNION ALL BY NAME
    SELECT * FROM delivered_alerts
),
filled AS (
    SELECT * REPLACE (
        coalesce(acknowledged_at, resolved_at) AS acknowledged_at,
        coalesce(resolved_by, 'unknown') AS resolved_by
    )
    FROM deliveries
    WHERE alert_id IS NOT NULL
)
SELECT * EXCLUDE (version, run_at),
    CASE
        WHEN resolved_at IS NOT NULL THEN 'resolved'
        WHEN acknowledged_at IS NOT NULL THEN 'acknowledged'
        ELSE 'pending'
    END AS alert_status,
    version
FROM filled
QUALIFY 1 = row_number() OVER (
    PARTITION BY alert_id
    ORDER BY run_at DESC, resolved_at DESC, acknowledged_at DESC, sensor_id DESC, machine_id DESC,
        alert_type DESC, severity DESC, triggered_at DESC, resolved_by DESC
)
