-- include quality/typed_cells
-- include quality/table_keys
SELECT row_id, table_name, if(s.row_key IS NULL, 'key_repeated', 'key_stored') AS rule, row_key
FROM incoming_keys LEFT JOIN stored_keys s USING (table_name, row_key)
QUALIFY s.row_key IS NOT NULL OR count(*) OVER (PARTITION BY table_name, row_key) > 1
