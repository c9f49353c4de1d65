SELECT factory_id, work_date, operator_id, max(job_slots) AS slots
FROM technician_roster
WHERE roster_id IS NOT NULL AND factory_id IS NOT NULL AND work_date IS NOT NULL AND job_slots > 0
    AND operator_id IN (SELECT operator_id FROM operators)
GROUP BY ALL
