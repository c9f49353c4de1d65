SELECT d.*,
    (SELECT count(*) FROM fact_production f WHERE f.date_sk = d.date_sk) AS output_rows,
    (SELECT count(*) FROM fact_quality f WHERE f.date_sk = d.date_sk) AS checks,
    (SELECT count(*) FROM fact_sensor_readings f WHERE f.date_sk = d.date_sk) AS readings,
    (SELECT count(*) FROM fact_maintenance f WHERE f.date_sk = d.date_sk) AS maintenance_jobs,
    (SELECT count(*) FROM fact_alerts f WHERE f.date_sk = d.date_sk) AS alert_count
FROM dim_date d
