WITH judged AS (
    SELECT sensor_id, is_anomaly IS TRUE AS flagged,
        (value < lower_limit OR value > upper_limit) IS TRUE AS outside
    FROM clean_sensor_readings
    JOIN sensor_limits USING (sensor_id)
    WHERE value IS NOT NULL
)
SELECT sensor_id,
    count(*) FILTER (flagged AND outside) AS flagged_outside,
    count(*) FILTER (flagged AND NOT outside) AS flagged_inside,
    count(*) FILTER (NOT flagged AND outside) AS unflagged_outside,
    count(*) FILTER (NOT flagged AND NOT outside) AS unflagged_inside,
    avg(if(outside, 0, 1)) FILTER (flagged) AS false_positive_share
FROM judged
GROUP BY ALL
