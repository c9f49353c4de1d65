WITH versions AS (
    SELECT version, table_name, count(*) AS table_records,
        lag(version) OVER (PARTITION BY table_name ORDER BY version) AS version_before
    FROM payload_records
    GROUP BY version, table_name
),
profile AS (
    SELECT version, table_name, field_name, count(*) AS present,
        count(*) FILTER (kind = 'NULL') AS null_values, count(as_text) AS text_values
    FROM payload_fields
    WHERE field_name IS NOT NULL
    GROUP BY ALL
)
SELECT version, table_name, field_name, table_records, present, null_values, text_values,
    version_before IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM profile b
        WHERE (b.version, b.table_name, b.field_name) = (version_before, p.table_name, p.field_name)
    ) AS is_new
FROM profile p
JOIN versions USING (version, table_name)
