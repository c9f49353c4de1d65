WITH yields AS (
    SELECT fiscal_period, product_code, year * 4 + quarter AS quarter_no,
        sum(units_produced)::BIGINT AS produced, sum(units_defective)::BIGINT AS defective,
        (produced - defective) / produced AS yield_rate
    FROM fact_production
    JOIN dim_date USING (date_sk)
    JOIN dim_product USING (product_sk)
    WHERE units_produced > 0 AND units_defective IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT y.fiscal_period, y.product_code, y.produced AS units_produced,
    y.defective AS units_defective, y.yield_rate,
    (rank() OVER (PARTITION BY y.quarter_no ORDER BY y.yield_rate))::INT AS yield_rank,
    p.yield_rate AS previous_yield
FROM yields y
LEFT JOIN yields p ON p.product_code = y.product_code AND p.quarter_no = y.quarter_no - 1
