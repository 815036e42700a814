-- include quality/typed_cells
SELECT row_id, table_name, column_name, typed_value
FROM cells JOIN judged USING (row_id, table_name)
WHERE fault IS NULL
