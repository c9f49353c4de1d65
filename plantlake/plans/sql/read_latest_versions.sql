SELECT table_name, count(*) OVER (PARTITION BY table_name) AS version_count, version,
    count(*) AS row_count, count(DISTINCT id) AS distinct_ids, min(id) AS min_id, max(id) AS max_id
FROM delivered_rows
GROUP BY table_name, version
QUALIFY version = max(version) OVER (PARTITION BY table_name)
