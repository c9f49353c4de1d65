WITH taken AS (
    SELECT * FROM fact_production JOIN dim_date USING (date_sk)
    WHERE factory_sk IS NOT NULL AND shift_sk IS NOT NULL
)
SELECT factory_sk, shift_sk, is_weekend,
    (SELECT min(shift_name) FROM dim_shift s WHERE s.shift_sk = t.shift_sk) AS shift_name,
    count(*) AS output_rows, sum(units_produced)::BIGINT AS units_produced,
    sum(downtime_minutes)::BIGINT AS downtime_minutes, avg(efficiency_percentage) AS avg_efficiency,
    avg(cycle_time_avg) AS avg_cycle_time,
    (SELECT avg(f.efficiency_percentage) FROM taken f WHERE f.factory_sk = t.factory_sk)
        AS factory_efficiency
FROM taken t
GROUP BY factory_sk, shift_sk, is_weekend
