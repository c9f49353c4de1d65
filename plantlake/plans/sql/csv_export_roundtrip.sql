SELECT * REPLACE (nullif(result, '') AS result, nullif(notes, '') AS notes)
FROM clean_quality_checks
