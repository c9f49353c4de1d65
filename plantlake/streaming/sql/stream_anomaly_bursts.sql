WITH marked AS (
    SELECT *, (reading_time - lag(reading_time) OVER w <= INTERVAL 10 MINUTES) IS NOT TRUE AS opens
    FROM timed_readings
    WHERE is_anomaly AND machine_id IS NOT NULL
    WINDOW w AS (PARTITION BY machine_id ORDER BY reading_time)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY machine_id ORDER BY reading_time) AS burst
    FROM marked
)
SELECT machine_id, min(reading_time) AS started_at, max(reading_time) AS ended_at,
    count(*) AS anomalies, count(DISTINCT sensor_id) AS sensor_count
FROM numbered
GROUP BY machine_id, burst
