SELECT (row_number() OVER (ORDER BY maintenance_type NULLS FIRST))::INT AS maint_type_sk,
    maintenance_type AS maint_type_name
FROM (SELECT DISTINCT maintenance_type FROM clean_maintenance_logs)
