WITH pairs AS (
    SELECT table_name, list_reverse_sort(list(DISTINCT version)) AS versions,
        versions[2] AS old_version, versions[1] AS new_version
    FROM delivered_rows
    GROUP BY table_name
),
ids AS (
    SELECT table_name, old_version, new_version, id,
        list_sort(list(DISTINCT record) FILTER (version = old_version AND id IS NOT NULL)) AS was,
        list_sort(list(DISTINCT record) FILTER (version = new_version AND id IS NOT NULL)) AS now
    FROM delivered_rows
    JOIN pairs USING (table_name)
    WHERE old_version IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT table_name, old_version, new_version,
    count(now) FILTER (was IS NULL) AS added_ids, count(was) FILTER (now IS NULL) AS removed_ids,
    count(*) FILTER (was <> now) AS changed_ids, count(*) FILTER (was = now) AS unchanged_ids
FROM ids
GROUP BY ALL
