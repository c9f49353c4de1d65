SELECT table_name, table_name || '.csv' AS export_name,
    array_to_string(column_names, ',') AS header, count(cells) AS row_count,
    coalesce(sum(len([c FOR c IN cells IF coalesce(c, '') = ''])), 0)::BIGINT AS empty_cells
FROM gold_columns
LEFT JOIN gold_cells USING (table_name)
GROUP BY ALL
