WITH days AS (
    SELECT sensor_id, reading_time::DATE AS day, avg(value) AS level
    FROM timed_readings
    WHERE sensor_id IS NOT NULL AND value <> -9999 AND is_anomaly IS NOT TRUE
    GROUP BY ALL
),
trends AS (
    SELECT sensor_id, count(*) AS day_count, max(day) AS last_day,
        if(count(*) >= 7, regr_slope(level, day - DATE '2020-01-01'), NULL) AS slope,
        avg(level) + slope * (last_day - DATE '2020-01-01' - avg(day - DATE '2020-01-01'))
            AS last_level
    FROM days
    GROUP BY sensor_id
)
SELECT sensor_id, day_count, last_day, last_level, slope AS drift_per_day,
    CASE
        WHEN last_level > upper_limit OR last_level < lower_limit THEN 0
        WHEN last_level + slope * 365 > upper_limit THEN (upper_limit - last_level) / slope
        WHEN last_level + slope * 365 < lower_limit THEN (lower_limit - last_level) / slope
    END AS days_to_limit
FROM trends
LEFT JOIN sensor_limits USING (sensor_id)
