WITH largest AS (
-- include plans/largest_warehouse
)
SELECT warehouse_id, physical_zone_id, product_ref, quantity
FROM stock JOIN physical_zones USING (physical_zone_id)
WHERE quantity > 0 AND warehouse_id <> (FROM largest)
