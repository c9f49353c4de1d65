SELECT if(date_sk < 20250101, 'history', 'detail') AS tier, date_sk,
    if(date_sk < 20250101, count(*), sum(readings))::BIGINT AS stored_rows,
    sum(readings)::BIGINT AS readings, sum(anomalies)::BIGINT AS anomalies
FROM rollup_sensor_daily
GROUP BY date_sk
