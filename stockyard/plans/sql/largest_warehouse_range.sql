WITH largest AS (
-- include plans/largest_warehouse
)
SELECT DISTINCT product_ref
FROM largest JOIN physical_zones USING (warehouse_id) JOIN stock USING (physical_zone_id)
WHERE quantity > 0
