WITH usable AS (
    SELECT payload_id, run_at,
        CASE WHEN json_valid(body) THEN body::JSON -> '$.tables' END AS tables
    FROM api_payloads
),
lists AS (
    SELECT payload_id, run_at, unnest(map_entries(tables::MAP(VARCHAR, JSON))) AS entry
    FROM usable
    WHERE json_type(tables) = 'OBJECT'
),
elements AS (
    SELECT payload_id, run_at, entry.key AS table_name,
        unnest(entry.value -> '$[*]') AS record,
        unnest(range(json_array_length(entry.value)::BIGINT)) AS position
    FROM lists
    WHERE json_type(entry.value) = 'ARRAY'
)
SELECT *, strftime(run_at, '%Y%m%dT%H%M%S') AS version
FROM elements
WHERE json_type(record) = 'OBJECT'
