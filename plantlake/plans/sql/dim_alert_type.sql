SELECT
    (row_number() OVER (ORDER BY alert_type NULLS FIRST, severity NULLS FIRST))::INT
        AS alert_type_sk,
    alert_type AS alert_type_name,
    severity AS severity_level,
    CASE
        WHEN alert_type LIKE '%threshold%' THEN 'Quality'
        WHEN alert_type LIKE '%quality%' THEN 'Environmental'
        WHEN alert_type LIKE '%machine%' THEN 'Mechanical'
        WHEN alert_type LIKE '%offline%' THEN 'Electrical'
        ELSE 'Operational'
    END AS category,
    coalesce(severity IN ('critical', 'high'), false) AS requires_ack
FROM (SELECT DISTINCT alert_type, severity FROM clean_alerts)
