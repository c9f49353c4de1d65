WITH months AS (
    SELECT line_id, date_trunc('month', production_date)::DATE AS month_start,
        480 * count(*) AS planned_minutes,
        (480 * count(*) - sum(downtime_minutes))::BIGINT AS run_minutes,
        sum(units_produced) AS produced, sum(units_defective) AS defective
    FROM clean_production_output
    WHERE COLUMNS('line_id|production_date|units_|downtime') IS NOT NULL
    GROUP BY ALL
),
capacities AS (
    SELECT line_id, max(capacity_units_hour) AS capacity FROM production_lines GROUP BY 1
)
SELECT line_id, month_start, planned_minutes, run_minutes,
    run_minutes / planned_minutes AS availability,
    if(capacity > 0 AND run_minutes > 0, produced / (capacity * run_minutes / 60), NULL)
        AS performance,
    if(produced > 0, (produced - defective) / produced, NULL) AS quality,
    availability * performance * quality AS oee
FROM months
LEFT JOIN capacities USING (line_id)
