SELECT DISTINCT shift_id AS shift_sk, * FROM newest_shifts WHERE shift_id IS NOT NULL
