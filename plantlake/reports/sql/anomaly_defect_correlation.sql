WITH sensor_days AS (
    SELECT sensor_sk, line_sk, date_sk, avg(value) AS mean, avg(if(is_anomaly, 1, 0)) AS share
    FROM fact_sensor_readings
    WHERE sensor_sk IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
),
line_days AS (
    SELECT line_sk, date_sk, sum(units_defective) / sum(units_produced) AS rate
    FROM fact_production
    WHERE units_produced > 0 AND units_defective IS NOT NULL
    GROUP BY ALL
),
coefficients AS (
    SELECT sensor_sk, line_sk, count(*) AS day_count, max(rate) - min(rate) >= 1e-9 AS varies,
        if(varies AND max(mean) - min(mean) >= 1e-9, corr(mean, rate), NULL) AS by_value,
        if(varies AND max(share) - min(share) >= 1e-9, corr(share, rate), NULL) AS by_share
    FROM sensor_days
    JOIN line_days USING (line_sk, date_sk)
    GROUP BY 1, 2
)
SELECT sensor_sk, line_sk, day_count, if(abs(by_value) < 1e-9, 0, by_value) AS value_corr,
    if(abs(by_share) < 1e-9, 0, by_share) AS anomaly_corr
FROM coefficients
WHERE day_count >= 3
