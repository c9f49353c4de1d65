SELECT * REPLACE (coalesce(corrective_action, 'Corrective action not taken') AS corrective_action)
FROM (SELECT DISTINCT * FROM newest_defects WHERE defect_id IS NOT NULL)
