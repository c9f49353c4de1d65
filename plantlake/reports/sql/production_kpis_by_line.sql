SELECT year, factory_name, line_sk, sum(units_produced)::BIGINT AS total_units,
    sum(units_defective)::BIGINT AS total_defects, avg(efficiency_percentage) AS avg_eff
FROM fact_production
JOIN dim_factory USING (factory_sk)
JOIN dim_date USING (date_sk)
WHERE year = 2025
GROUP BY ALL
