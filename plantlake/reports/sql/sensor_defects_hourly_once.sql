SELECT date_actual, time_sk::BIGINT AS hour_of_day, machine_sk, line_sk, count(*) AS readings,
    avg(value) AS avg_sensor, line_day_defects
FROM fact_sensor_readings
JOIN dim_date USING (date_sk)
LEFT JOIN (
    SELECT date_sk, line_sk, sum(units_defective)::BIGINT AS line_day_defects
    FROM fact_production GROUP BY ALL
) USING (date_sk, line_sk)
WHERE date_sk BETWEEN 20250101 AND 20250107 AND machine_sk IS NOT NULL
GROUP BY ALL
