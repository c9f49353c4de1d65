SELECT DISTINCT factory_id AS factory_sk, * FROM factories WHERE factory_id IS NOT NULL
