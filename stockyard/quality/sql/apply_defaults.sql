-- include quality/typed_cells
SELECT row_id, table_name, column_name, if(omitted, default_value, x) AS final_value,
       omitted AS defaulted
FROM cells
WHERE default_value IS NOT NULL
