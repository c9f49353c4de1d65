-- One row per field of each record, read as every type that it fits. An empty record has one row.
WITH entries AS (
    SELECT * EXCLUDE (record), map_entries(record::MAP(VARCHAR, JSON)) AS entries
    FROM payload_records
),
fields AS (
    SELECT * EXCLUDE (entries), unnest(if(len(entries) = 0, [NULL], entries)) AS entry FROM entries
)
SELECT payload_id, run_at, version, table_name, position,
    entry.key AS field_name,
    coalesce(json_type(entry.value), 'NULL') AS kind,
    if(kind = 'VARCHAR', entry.value ->> '$', NULL) AS as_text,
    if(kind = 'BOOLEAN', (entry.value ->> '$') = 'true', NULL) AS as_flag,
    if(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(entry.value AS DOUBLE), NULL) AS as_number,
    if(kind IN ('BIGINT', 'UBIGINT'), try_cast(entry.value AS BIGINT), NULL) AS as_integer,
    if(regexp_full_match(as_text, '\d{4}-\d\d-\d\d'), try_cast(as_text AS DATE), NULL) AS as_date,
    if(
        regexp_full_match(as_text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?Z?'),
        try_cast(as_text AS TIMESTAMP),
        NULL
    ) AS as_time
FROM fields
