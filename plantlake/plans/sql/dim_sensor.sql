SELECT DISTINCT sensor_id AS sensor_sk, * FROM sensors WHERE sensor_id IS NOT NULL
