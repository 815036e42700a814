-- include quality/typed_cells
SELECT row_id, table_name, column_name AS rule, x AS raw_value
FROM cells
WHERE x IS NOT NULL AND typed_value IS NULL
UNION ALL
SELECT row_id, table_name, 'malformed', NULL FROM raw WHERE NOT well_formed
