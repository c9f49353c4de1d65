WITH taken AS (
    SELECT * FROM clean_quality_checks
    WHERE check_date IS NOT NULL AND sample_size > 0 AND defects_found BETWEEN 0 AND sample_size
),
centres AS (SELECT line_id, sum(defects_found) / sum(sample_size) AS centre FROM taken GROUP BY 1)
SELECT line_id, check_date, sum(sample_size)::BIGINT AS sampled,
    sum(defects_found)::BIGINT AS defects, defects / sampled AS defect_share, centre,
    least(centre + 3 * sqrt(centre * (1 - centre) / sampled), 1) AS upper_limit,
    defect_share > upper_limit + 1e-9 AS out_of_control
FROM taken
JOIN centres USING (line_id)
GROUP BY line_id, check_date, centre
