SELECT DISTINCT operator_id AS operator_sk, * FROM operators WHERE operator_id IS NOT NULL
