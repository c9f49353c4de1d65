WITH inspected AS (
    SELECT order_sk, count(*) AS checks, count(*) FILTER (NOT check_passed) AS failed_checks,
        avg(defect_rate_pct) AS avg_defect_rate
    FROM fact_quality GROUP BY ALL
),
made AS (
    SELECT order_sk, sum(units_produced)::BIGINT AS units_produced,
        sum(units_defective)::BIGINT AS lost_units
    FROM fact_production GROUP BY ALL
)
SELECT order_sk, coalesce(checks, 0) AS checks, coalesce(failed_checks, 0) AS failed_checks,
    avg_defect_rate, units_produced, lost_units,
    if(units_produced > 0, 100 * lost_units / units_produced, NULL) AS lost_pct
FROM inspected
FULL JOIN made USING (order_sk)
WHERE order_sk IS NOT NULL
