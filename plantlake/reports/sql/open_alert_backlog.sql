WITH taken AS (
    SELECT * FROM clean_alerts
    WHERE year(triggered_at) BETWEEN 2020 AND 2030 AND (resolved_at < triggered_at) IS NOT TRUE
),
changes AS (
    SELECT severity, triggered_at AS moment, 1 AS opened, 0 AS closed FROM taken
    UNION ALL
    SELECT severity, resolved_at, 0, 1 FROM taken WHERE resolved_at IS NOT NULL
),
with_midnights AS (
    SELECT * FROM changes
    UNION ALL
    SELECT DISTINCT severity, moment::DATE::TIMESTAMP, 0, 0 FROM changes
),
levels AS (
    SELECT *, (sum(opened - closed) OVER (PARTITION BY severity ORDER BY moment))::BIGINT AS backlog
    FROM with_midnights
)
SELECT severity, moment::DATE AS alert_date, sum(opened)::BIGINT AS opened,
    sum(closed)::BIGINT AS closed, arg_max(backlog, moment) AS open_at_end,
    max(backlog) AS peak_open
FROM levels
GROUP BY ALL
