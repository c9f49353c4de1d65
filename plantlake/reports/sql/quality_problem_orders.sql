SELECT order_id, dim_product.product_code, sum(defects_found)::BIGINT AS total_defects,
    avg(defect_rate_pct) AS avg_defect_rate, count(*) FILTER (NOT check_passed) AS failed_checks
FROM fact_quality
JOIN dim_product USING (product_sk)
JOIN dim_order USING (order_sk)
WHERE date_sk // 10000 = 2025
GROUP BY ALL
HAVING round(avg_defect_rate, 9) > 5
ORDER BY avg_defect_rate DESC
