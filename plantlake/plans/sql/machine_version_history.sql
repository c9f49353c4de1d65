WITH states AS (
    SELECT machine_id, run_at, line_id, is_active
    FROM delivered_machines
    WHERE machine_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY machine_id, run_at ORDER BY line_id DESC, is_active DESC
    )
),
changes AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY machine_id ORDER BY run_at)
    QUALIFY row_number() OVER w = 1
        OR line_id IS DISTINCT FROM lag(line_id) OVER w
        OR is_active IS DISTINCT FROM lag(is_active) OVER w
)
SELECT machine_id, run_at AS valid_from,
    lead(run_at) OVER (PARTITION BY machine_id ORDER BY run_at) AS valid_to,
    line_id, is_active, valid_to IS NULL AS is_current
FROM changes
