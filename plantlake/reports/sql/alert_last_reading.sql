WITH raised AS (
    SELECT DISTINCT alert_id, sensor_id, triggered_at FROM clean_alerts
    WHERE sensor_id IS NOT NULL AND triggered_at IS NOT NULL
),
winners AS (
    SELECT * FROM timed_readings
    WHERE value IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY sensor_id, reading_time ORDER BY reading_id DESC, value DESC
    )
)
SELECT a.*, reading_id, reading_time, value, epoch(triggered_at - reading_time) AS age_seconds
FROM raised a
ASOF LEFT JOIN winners r ON a.sensor_id = r.sensor_id AND a.triggered_at >= r.reading_time
