WITH fixes AS (
    SELECT * FROM clean_maintenance_logs
    WHERE maintenance_type = 'corrective' AND year(performed_date) BETWEEN 2020 AND 2030
),
spaced AS (
    SELECT *, performed_date - (
        SELECT max(e.performed_date) FROM fixes e
        WHERE e.machine_id = f.machine_id AND e.performed_date < f.performed_date
    ) AS gap
    FROM fixes f
)
SELECT machine_id, count(log_id) AS repairs, count(DISTINCT performed_date) AS failure_days,
    max(performed_date) AS last_failure,
    if(failure_days > 1, (last_failure - min(performed_date)) / (failure_days - 1), NULL)
        AS mean_days_between,
    min(gap)::INT AS shortest_gap_days, avg(downtime_hours) AS mean_repair_hours
FROM (SELECT DISTINCT machine_id FROM dim_machine)
LEFT JOIN spaced USING (machine_id)
GROUP BY machine_id
