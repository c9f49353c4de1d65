WITH visits AS (
    SELECT machine_id, min(line_id) AS line_id,
        EXISTS (
            FROM clean_alerts a
            WHERE a.machine_id = m.machine_id AND severity = 'critical'
                AND triggered_at::DATE BETWEEN '2025-03-25' AND '2025-03-31'
        ) AS at_risk,
        (
            SELECT min(scheduled_date) FROM newest_maintenance_schedules s
            WHERE s.machine_id = m.machine_id AND schedule_id IS NOT NULL
                AND scheduled_date BETWEEN '2025-04-01' AND '2025-04-14'
        ) AS due,
        (
            SELECT coalesce(avg(downtime_hours), 2) FROM clean_maintenance_logs l
            WHERE l.machine_id = m.machine_id AND downtime_hours > 0
        ) AS hours
    FROM dim_machine m
    GROUP BY machine_id
)
SELECT machine_id, if(at_risk, 'at_risk', 'due') AS reason,
    (SELECT min(factory_id) FROM production_lines l WHERE l.line_id = v.line_id) AS factory_id,
    planned_date,
    hours / 96 * (
        SELECT coalesce(sum(units_produced), 0) FROM clean_production_output o
        WHERE o.line_id = v.line_id AND units_produced > 0
            AND production_date BETWEEN '2025-03-04' AND '2025-03-31'
            AND dayofweek(production_date) = dayofweek(planned_date)
    ) AS lost_units
FROM visits v
JOIN (SELECT DATE '2025-04-01' + range::INT AS planned_date FROM range(14))
    ON if(at_risk, planned_date <= '2025-04-07', abs(planned_date - due) <= 3)
