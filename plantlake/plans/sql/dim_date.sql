SELECT strftime(d, '%Y%m%d')::INT AS date_sk, d::DATE AS date_actual,
    (dayofweek(d) + 1)::INT AS day_of_week, dayname(d) AS day_name,
    weekofyear(d)::INT AS week_of_year, month(d)::INT AS month_number, monthname(d) AS month_name,
    quarter(d)::INT AS quarter, year(d)::INT AS year, dayofweek(d) IN (0, 6) AS is_weekend,
    false AS is_holiday, 'FY' || year(d) || '-Q' || quarter(d) AS fiscal_period
FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS days (d)
