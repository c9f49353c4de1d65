SELECT r.reading_id AS sensor_reading_sk, d.date_sk, hour(r.reading_time)::INT AS time_sk,
    s.sensor_sk, m.machine_sk, l.line_sk, r.reading_time AS timestamp, r.value, r.is_anomaly,
    try_cast(r.quality_score AS INT) AS quality_score
FROM distinct_readings r
LEFT JOIN dim_date d ON d.date_actual = r.reading_time::DATE
LEFT JOIN dim_sensor s ON s.sensor_id = r.sensor_id
LEFT JOIN dim_machine m ON m.machine_id = r.machine_id
LEFT JOIN dim_production_line l ON l.line_id = m.line_id
