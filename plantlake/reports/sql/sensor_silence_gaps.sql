WITH times AS (
    SELECT DISTINCT sensor_id, reading_time FROM timed_readings WHERE sensor_id IS NOT NULL
)
SELECT sensor_id, reading_time AS silent_from,
    lead(reading_time) OVER (PARTITION BY sensor_id ORDER BY reading_time) AS resumed_at,
    epoch(coalesce(resumed_at, max(reading_time) OVER ()) - reading_time) / 3600 AS gap_hours
FROM times
QUALIFY gap_hours > 48
