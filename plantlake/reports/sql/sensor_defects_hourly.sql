SELECT timestamp::DATE AS date_actual, time_sk::BIGINT AS hour_of_day, machine_name,
    avg(value) AS avg_sensor, sum(units_defective)::BIGINT AS defects
FROM fact_sensor_readings
JOIN dim_machine USING (machine_sk)
LEFT JOIN fact_production USING (date_sk, line_sk)
WHERE date_sk BETWEEN 20250101 AND 20250107
GROUP BY ALL
