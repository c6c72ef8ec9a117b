SELECT table_name, column_name, content AS value, row_count FROM typed_cells WHERE NOT readable
