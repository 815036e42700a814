WITH winner AS (
-- include plans/best_selling_product
)
SELECT name AS WarehouseName, designation AS PhysicalZoneDesignation
FROM winner
JOIN stock USING (product_ref)
JOIN physical_zones USING (physical_zone_id)
JOIN warehouses USING (warehouse_id)
WHERE quantity > 0
