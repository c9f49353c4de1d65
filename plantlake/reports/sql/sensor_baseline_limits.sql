WITH RECURSIVE passes (sensor_id, value_count, pass, kept) AS (
    SELECT sensor_id, count(*), 0, list(value)
    FROM clean_sensor_readings
    WHERE sensor_id IS NOT NULL AND value IS NOT NULL
    GROUP BY sensor_id
    UNION ALL
    SELECT sensor_id, value_count, pass + 1,
        [v FOR v IN kept IF abs(v - centre) <= 3 * deviation + 1e-9] AS staying
    FROM (SELECT *, list_avg(kept) AS centre, list_stddev_pop(kept) AS deviation FROM passes)
    WHERE len(staying) < len(kept)
)
SELECT sensor_id, value_count, len(kept) AS kept_count, pass AS rounds, list_avg(kept) AS centre,
    centre - 3 * list_stddev_pop(kept) AS lower_limit,
    centre + 3 * list_stddev_pop(kept) AS upper_limit
FROM passes
QUALIFY pass = max(pass) OVER (PARTITION BY sensor_id)
