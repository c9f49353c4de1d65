SELECT line_sk, severity_level, (severity_level IN ('critical', 'high')) IS TRUE AS requires_ack,
    count(*) AS alert_count, count(*) FILTER (NOT acknowledged_flag) AS unacknowledged,
    avg(if(acknowledged_flag, 0, 1)) AS unacknowledged_share,
    min(date_sk) FILTER (NOT acknowledged_flag) AS oldest_date_sk
FROM fact_alerts
GROUP BY ALL
