SELECT machine_id, avg((is_anomaly IS TRUE)::INT) AS anomaly_share,
    (SELECT count(*) FROM clean_alerts a WHERE a.machine_id = r.machine_id) AS alert_count,
    (
        SELECT count(*) FROM clean_maintenance_logs l
        WHERE l.machine_id = r.machine_id AND maintenance_type = 'corrective'
    ) AS repairs,
    (
        SELECT coalesce(sum(downtime_hours), 0) FROM clean_maintenance_logs l
        WHERE l.machine_id = r.machine_id
    ) AS downtime_hours
FROM clean_sensor_readings r
WHERE machine_id IN (SELECT machine_id FROM machines)
GROUP BY machine_id
