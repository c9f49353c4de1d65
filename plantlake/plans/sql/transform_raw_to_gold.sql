SELECT table_name, count(cells) AS row_count, len(column_names)::INT AS column_count,
    coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells
FROM gold_columns
LEFT JOIN gold_cells USING (table_name)
GROUP BY ALL
