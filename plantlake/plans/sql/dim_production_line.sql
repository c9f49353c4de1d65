SELECT DISTINCT line_id AS line_sk, * FROM production_lines WHERE line_id IS NOT NULL
