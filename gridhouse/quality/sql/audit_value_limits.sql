SELECT table_name, column_name, sum(row_count)::BIGINT AS row_count, count(*) AS distinct_values,
       max(length(content))::INT AS max_length
FROM typed_cells
WHERE NOT fits
GROUP BY ALL
