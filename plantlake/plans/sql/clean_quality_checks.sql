SELECT * REPLACE (coalesce(notes, 'No notes provided') AS notes)
FROM (SELECT DISTINCT * FROM quality_checks WHERE check_id IS NOT NULL)
