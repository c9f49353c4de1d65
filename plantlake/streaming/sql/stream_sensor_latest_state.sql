SELECT sensor_id, reading_id, reading_time, value,
    max(reading_time) FILTER (is_anomaly) OVER (PARTITION BY sensor_id) AS last_anomaly_at
FROM timed_readings
WHERE sensor_id IS NOT NULL AND value IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY sensor_id ORDER BY reading_time DESC, reading_id DESC, value DESC
)
