SELECT DISTINCT * FROM parsed_readings WHERE reading_id IS NOT NULL
