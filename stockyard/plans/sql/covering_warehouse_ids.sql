WITH largest AS (
-- include plans/largest_warehouse
),
required AS (
-- include plans/largest_warehouse_range
)
SELECT warehouse_id
FROM stock JOIN physical_zones USING (physical_zone_id) ANTI JOIN largest USING (warehouse_id)
GROUP BY warehouse_id
HAVING list_has_all(list(product_ref), (SELECT list(product_ref) FROM required))
