SELECT
    run_at,
    version,
    max(as_integer) FILTER (field_name = 'factory_id') AS factory_id,
    max(as_text) FILTER (field_name = 'factory_name') AS factory_name,
    max(as_text) FILTER (field_name = 'location') AS location,
    max(as_text) FILTER (field_name = 'region') AS region,
    max(as_text) FILTER (field_name = 'manager_name') AS manager_name,
    max(as_integer) FILTER (field_name = 'total_area_sqm') AS total_area_sqm
FROM payload_fields
WHERE table_name = 'factories'
GROUP BY run_at, version, payload_id, position
