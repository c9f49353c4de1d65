WITH production AS (
    SELECT date_sk, line_sk, sum(units_produced)::BIGINT AS units_produced,
        sum(units_defective)::BIGINT AS units_defective
    FROM fact_production GROUP BY ALL
),
quality AS (
    SELECT date_sk, line_sk, count(*) AS checks, count(*) FILTER (NOT check_passed) AS failed_checks
    FROM fact_quality GROUP BY ALL
),
telemetry AS (
    SELECT date_sk, line_sk, count(*) AS readings, count(*) FILTER (is_anomaly) AS anomalies
    FROM fact_sensor_readings GROUP BY ALL
),
alerting AS (SELECT date_sk, line_sk, count(*) AS alert_count FROM fact_alerts GROUP BY ALL),
upkeep AS (
    SELECT date_sk, line_sk, sum(cost_amount) AS maintenance_cost FROM fact_maintenance GROUP BY ALL
)
SELECT date_sk, line_sk, coalesce(COLUMNS(* EXCLUDE (date_sk, line_sk)), 0)
FROM production
FULL JOIN quality USING (date_sk, line_sk)
FULL JOIN telemetry USING (date_sk, line_sk)
FULL JOIN alerting USING (date_sk, line_sk)
FULL JOIN upkeep USING (date_sk, line_sk)
WHERE date_sk IS NOT NULL AND line_sk IS NOT NULL
