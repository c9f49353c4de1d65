WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY sensor_id ORDER BY reading_time, reading_id, is_anomaly IS TRUE
    ) AS position
    FROM timed_readings
    WHERE sensor_id IS NOT NULL
),
runs AS (
    SELECT *, position - row_number() OVER (PARTITION BY sensor_id ORDER BY position) AS run
    FROM numbered
    WHERE is_anomaly
)
SELECT sensor_id, row_number() OVER (PARTITION BY sensor_id ORDER BY run) AS episode_no,
    min(reading_time) AS started_at, max(reading_time) AS ended_at, count(*) AS readings,
    min(value) AS min_value, max(value) AS max_value
FROM runs
GROUP BY sensor_id, run
HAVING count(*) >= 3
