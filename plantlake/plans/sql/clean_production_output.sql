SELECT DISTINCT * FROM production_output WHERE output_id IS NOT NULL
