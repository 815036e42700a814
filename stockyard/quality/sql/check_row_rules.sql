-- include quality/typed_cells
SELECT * FROM broken_rules
