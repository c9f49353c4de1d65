WITH counted AS (
    SELECT (SELECT min(product_code) FROM production_orders o WHERE o.order_id = d.order_id)
            AS product_code,
        lower(trim(defect_type)) AS defect_type, count(*) AS defects,
        count(*) FILTER (corrective_action = 'Corrective action not taken') AS uncorrected
    FROM clean_defects d
    GROUP BY 1, 2
)
SELECT *, defects / sum(defects) OVER product AS share,
    sum(defects) OVER (product ORDER BY defects DESC, defect_type NULLS FIRST)
        / sum(defects) OVER product AS cumulative_share
FROM counted
WINDOW product AS (PARTITION BY product_code)
