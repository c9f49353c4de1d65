WITH taken AS (
    SELECT *, date_trunc('month', date_actual)::DATE AS month_start,
        (SELECT min(region) FROM dim_factory f WHERE f.factory_sk = p.factory_sk) AS region
    FROM fact_production p
    JOIN dim_date USING (date_sk)
)
SELECT month_start,
    CASE grouping(region, factory_sk, line_sk)
        WHEN 0 THEN 'line' WHEN 1 THEN 'factory' WHEN 3 THEN 'region' ELSE 'all'
    END AS level,
    region, factory_sk, line_sk, count(*) AS output_rows, count(DISTINCT order_sk) AS order_count,
    sum(units_produced)::BIGINT AS units_produced, sum(units_defective)::BIGINT AS units_defective,
    avg(efficiency_percentage) AS avg_efficiency
FROM taken
GROUP BY month_start, ROLLUP (region, factory_sk, line_sk)
