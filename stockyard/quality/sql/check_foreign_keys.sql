-- include quality/typed_cells
-- include quality/table_keys
SELECT p.row_id, p.table_name, rule, parent_key AS missing_key
FROM unstored_pointers p
ANTI JOIN incoming_keys k ON k.table_name = p.parent AND k.row_key = p.parent_key
