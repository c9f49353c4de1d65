SELECT runs.version, table_name, count(record) AS row_count,
    if(count(record) > 0, 'landed', 'failed') AS status
FROM (SELECT DISTINCT strftime(run_at, '%Y%m%dT%H%M%S') AS version FROM api_payloads) runs
LEFT JOIN payload_records USING (version)
GROUP BY ALL
