SELECT DISTINCT machine_id AS machine_sk, * FROM machines WHERE machine_id IS NOT NULL
