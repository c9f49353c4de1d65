WITH listed AS (
    SELECT machine_id, performed_date, unnest(string_split(parts_replaced, ',')) AS item
    FROM clean_maintenance_logs
    WHERE machine_id IS NOT NULL AND year(performed_date) BETWEEN 2020 AND 2030
        AND parts_replaced <> 'No parts replaced'
),
replacements AS (
    SELECT DISTINCT machine_id, performed_date, lower(trim(item)) AS part
    FROM listed
    WHERE trim(item) <> ''
),
lives AS (
    SELECT *, (SELECT min(machine_type) FROM machines m WHERE m.machine_id = r.machine_id)
            AS machine_type,
        (
            SELECT min(r.performed_date - e.performed_date)
            FROM replacements e
            WHERE e.machine_id = r.machine_id AND e.part = r.part
                AND e.performed_date < r.performed_date
        ) AS days
    FROM replacements r
)
SELECT machine_type, part, count(*) AS replacements, count(DISTINCT machine_id) AS machines,
    avg(days) AS mean_life_days, min(days)::INT AS shortest_life_days
FROM lives
GROUP BY machine_type, part
