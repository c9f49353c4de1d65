SELECT reading_id, sensor_id, reading_time, value, count(*) OVER w AS baseline_count,
    avg(value) OVER w AS baseline_mean,
    (value - baseline_mean) / stddev_samp(value) OVER w AS z_score
FROM timed_readings
WHERE sensor_id IS NOT NULL AND value IS NOT NULL
WINDOW w AS (
    PARTITION BY sensor_id ORDER BY reading_time
    RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)
QUALIFY baseline_count >= 10 AND stddev_samp(value) OVER w > 1e-6 AND abs(z_score) > 3 + 1e-9
