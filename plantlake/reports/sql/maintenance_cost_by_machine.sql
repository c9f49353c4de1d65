SELECT machine_name, maint_type_name, count(*) AS events, sum(cost_amount) AS total_cost,
    sum(downtime_hours) AS total_downtime
FROM fact_maintenance
JOIN dim_machine USING (machine_sk)
JOIN dim_maintenance_type ON maint_type_sk = maintenance_type_sk
WHERE date_sk // 10000 = 2025
GROUP BY ALL
ORDER BY total_cost DESC NULLS LAST
