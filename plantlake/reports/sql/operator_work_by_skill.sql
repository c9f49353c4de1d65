WITH levels AS (
    SELECT operator_sk, min(certification_level) AS level FROM dim_operator GROUP BY ALL
),
staff AS (SELECT level, count(*) AS operator_count FROM levels GROUP BY ALL),
inspected AS (
    SELECT level, count(*) AS checks, count(*) FILTER (NOT check_passed) AS failed_checks,
        avg(defect_rate_pct) AS avg_defect_rate
    FROM fact_quality JOIN levels USING (operator_sk) GROUP BY ALL
),
maintained AS (
    SELECT level, count(*) AS jobs, sum(labor_hours) AS labor_hours
    FROM fact_maintenance JOIN levels USING (operator_sk) GROUP BY ALL
)
SELECT s.level AS certification_level, operator_count, coalesce(checks, 0) AS checks,
    coalesce(failed_checks, 0) AS failed_checks, avg_defect_rate,
    coalesce(jobs, 0) AS maintenance_jobs, labor_hours
FROM staff s
LEFT JOIN inspected i ON i.level IS NOT DISTINCT FROM s.level
LEFT JOIN maintained m ON m.level IS NOT DISTINCT FROM s.level
