SELECT store_table, row_key, field_name, arg_max(cell_value, cell_name) AS field_value
FROM current_cells WHERE starts_with(row_key, '20221231') GROUP BY ALL
