WITH delivery AS (
    SELECT DISTINCT * EXCLUDE (run_at)
    FROM delivered_production_output
    WHERE output_id IS NOT NULL AND version = (SELECT max(version) FROM delivered_production_output)
),
stored AS (
    SELECT *, 'initial' AS version
    FROM clean_production_output
    WHERE output_id NOT IN (SELECT output_id FROM delivery)
    UNION ALL BY NAME
    SELECT * FROM delivery
)
SELECT production_date, version, count(*) AS row_count,
    sum(units_produced)::BIGINT AS units_produced, sum(units_defective)::BIGINT AS units_defective
FROM stored
GROUP BY ALL
