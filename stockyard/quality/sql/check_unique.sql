-- include quality/typed_cells
, unique_values AS (
-- include quality/unique_values
)
SELECT row_id, table_name, column_name AS rule, x AS raw_value
FROM unique_values
QUALIFY is_stored OR count(*) OVER (PARTITION BY table_name, column_name, folded) > 1
