-- include quality/typed_cells
-- include quality/table_keys
, unique_values AS (
-- include quality/unique_values
),
sound AS (SELECT row_id FROM judged WHERE fault IS NULL),
duplicates AS (
    SELECT row_id
    FROM sound JOIN incoming_keys USING (row_id) LEFT JOIN stored_keys s USING (table_name, row_key)
    QUALIFY s.row_key IS NOT NULL OR row_id > min(row_id) OVER (PARTITION BY table_name, row_key)
    UNION
    SELECT row_id
    FROM sound JOIN unique_values USING (row_id)
    QUALIFY is_stored OR row_id > min(row_id) OVER (PARTITION BY table_name, column_name, folded)
),
offers AS (FROM sound JOIN incoming_keys USING (row_id) ANTI JOIN duplicates USING (row_id)),
parents AS MATERIALIZED (
    SELECT p.row_id, o.row_id AS parent_row
    FROM unstored_pointers p
    LEFT JOIN offers o ON o.table_name = p.parent AND o.row_key = p.parent_key
),
orphans (row_id) AS (
    SELECT row_id FROM parents WHERE parent_row IS NULL
    UNION
    SELECT parents.row_id FROM parents JOIN orphans ON orphans.row_id = parent_row
)
SELECT row_id, table_name,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN row_id IN (FROM duplicates) THEN 'duplicate'
            WHEN row_id IN (FROM orphans) THEN 'orphan'
            ELSE 'loaded' END AS outcome
FROM judged
