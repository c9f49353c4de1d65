SELECT machine_id, count(*) AS events, sum(cost) AS total_cost, operating_hours,
    if(operating_hours > 0, total_cost / operating_hours, NULL) AS cost_per_hour
FROM clean_maintenance_logs
JOIN (SELECT machine_id, max(operating_hours) AS operating_hours FROM machines GROUP BY ALL)
    USING (machine_id)
WHERE year(performed_date) = 2025
GROUP BY machine_id, operating_hours
