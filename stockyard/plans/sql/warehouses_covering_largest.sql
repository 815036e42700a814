WITH covering AS (
-- include plans/covering_warehouse_ids
)
SELECT name AS WarehouseName FROM covering JOIN warehouses USING (warehouse_id)
