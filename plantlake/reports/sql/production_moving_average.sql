WITH days AS (
    SELECT line_id, production_date, sum(units_produced)::BIGINT AS units
    FROM clean_production_output
    WHERE units_produced IS NOT NULL
    GROUP BY ALL
)
SELECT d.*, count(*) AS days_in_window, sum(w.units)::BIGINT AS units_7d,
    avg(w.units) AS avg_units_7d
FROM days d
JOIN days w ON w.line_id = d.line_id AND d.production_date - w.production_date BETWEEN 0 AND 6
GROUP BY ALL
