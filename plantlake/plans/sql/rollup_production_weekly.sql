SELECT date_trunc('week', date_actual)::DATE AS week_start, factory_sk, line_sk, product_sk,
    count(*) AS output_rows, count(DISTINCT date_sk) AS active_days,
    sum(units_produced)::BIGINT AS units_produced, sum(units_defective)::BIGINT AS units_defective,
    sum(downtime_minutes)::BIGINT AS downtime_minutes, avg(efficiency_percentage) AS avg_efficiency
FROM fact_production
JOIN dim_date USING (date_sk)
GROUP BY ALL
