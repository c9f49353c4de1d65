SELECT h::INT AS time_sk, h AS hour_of_day, 0 AS minute_of_hour,
    CASE
        WHEN h >= 18 THEN 'Evening' WHEN h >= 12 THEN 'Afternoon' WHEN h >= 6 THEN 'Morning'
        ELSE 'Night'
    END AS time_of_day,
    if(h < 12, 'AM', 'PM') AS period_am_pm, printf('%02d:00 - %02d:59', h, h) AS hour_band,
    h BETWEEN 6 AND 9 OR h BETWEEN 17 AND 20 AS is_peak_hour
FROM range(24) AS hours (h)
