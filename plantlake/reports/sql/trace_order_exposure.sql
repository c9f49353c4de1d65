WITH starts AS (
    SELECT order_id, line_id,
        production_date + try_cast(start_time || ':00' AS TIME) AS started,
        production_date + try_cast(end_time || ':00' AS TIME) AS same_day_end
    FROM clean_production_output
    JOIN dim_shift USING (shift_id)
    WHERE order_id IS NOT NULL AND production_date IS NOT NULL
        AND regexp_full_match(start_time, '([01]\d|2[0-3]):[0-5]\d')
        AND regexp_full_match(end_time, '([01]\d|2[0-3]):[0-5]\d')
),
periods AS (
    SELECT order_id, machine_id, started,
        if(same_day_end > started, same_day_end, same_day_end + INTERVAL 1 DAY) AS ended
    FROM starts
    JOIN (SELECT machine_id, min(line_id) AS line_id FROM dim_machine GROUP BY 1) USING (line_id)
),
measured AS (
    SELECT order_id, machine_id, count(*) AS readings, count(*) FILTER (is_anomaly) AS anomalies,
        min(reading_time) FILTER (is_anomaly) AS first_anomaly
    FROM (
        SELECT DISTINCT order_id, r.* FROM periods p JOIN distinct_readings r
            ON r.machine_id = p.machine_id AND reading_time >= started AND reading_time < ended
    )
    GROUP BY ALL
),
alerted AS (
    SELECT order_id, machine_id, count(*) AS alert_count,
        count(*) FILTER (severity IN ('critical', 'high')) AS severe_alerts
    FROM (
        SELECT DISTINCT order_id, a.* FROM periods p JOIN alerts a
            ON a.machine_id = p.machine_id AND triggered_at >= started AND triggered_at < ended
        WHERE alert_id IS NOT NULL
    )
    GROUP BY ALL
)
SELECT order_id, machine_id, first_start, last_end, coalesce(readings, 0) AS readings,
    coalesce(anomalies, 0) AS anomalies, first_anomaly, coalesce(alert_count, 0) AS alert_count,
    coalesce(severe_alerts, 0) AS severe_alerts
FROM (
    SELECT order_id, machine_id, min(started) AS first_start, max(ended) AS last_end
    FROM periods
    GROUP BY ALL
)
LEFT JOIN measured USING (order_id, machine_id)
LEFT JOIN alerted USING (order_id, machine_id)
