-- include quality/typed_cells
SELECT row_id, table_name, column_name AS rule, omitted FROM cells WHERE required AND x IS NULL
