WITH copies AS (SELECT *, row_number() OVER (PARTITION BY r) AS copy FROM parsed_readings r)
SELECT sensor_id,
    CASE
        WHEN copy > 1 THEN 'repeat'
        WHEN reading_id IS NULL THEN 'null_id'
        WHEN reading_time IS NULL THEN 'bad_time'
        WHEN year(reading_time) NOT BETWEEN 2020 AND 2030 THEN 'date_out_of_range'
        WHEN (sensor_id IN (SELECT sensor_id FROM sensors)) IS NOT TRUE THEN 'unknown_sensor'
        WHEN (machine_id IN (SELECT machine_id FROM machines)) IS NOT TRUE THEN 'unknown_machine'
        ELSE 'ok'
    END AS verdict,
    count(*) AS row_count
FROM copies
GROUP BY 1, 2
