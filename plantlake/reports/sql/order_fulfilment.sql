WITH terms AS (
    SELECT order_id, max(quantity_ordered) AS quantity_ordered,
        max(target_end_date) AS target_end_date
    FROM dim_order
    GROUP BY ALL
),
days AS (
    SELECT order_id, production_date,
        sum(coalesce(units_produced, 0) - coalesce(units_defective, 0)) AS good
    FROM clean_production_output
    GROUP BY ALL
),
progress AS (
    SELECT *, (
        SELECT sum(e.good) FROM days e
        WHERE e.order_id = d.order_id AND e.production_date <= d.production_date
    ) AS so_far
    FROM days d
)
SELECT order_id, quantity_ordered, target_end_date, coalesce(sum(good), 0)::BIGINT AS good_units,
    if(quantity_ordered > 0, good_units / quantity_ordered, NULL) AS fill_rate,
    min(production_date) FILTER (quantity_ordered BETWEEN 1 AND so_far) AS completed_date,
    (completed_date - target_end_date)::INT AS days_late
FROM terms
LEFT JOIN progress USING (order_id)
GROUP BY 1, 2, 3
