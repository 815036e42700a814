-- include quality/typed_cells
, counts AS (
-- include loading/latest_stock_counts
)
SELECT warehouse_id, product_ref, min_stock, sum(coalesce(counted, quantity))::BIGINT AS on_hand,
       coalesce(sum(quantity), 0)::BIGINT AS stored_on_hand, max(received_at) AS last_count_at
FROM stock
FULL JOIN counts USING (physical_zone_id, product_ref)
JOIN physical_zones USING (physical_zone_id)
JOIN stock_definitions USING (warehouse_id, product_ref)
GROUP BY warehouse_id, product_ref, min_stock
HAVING last_count_at IS NOT NULL AND on_hand < min_stock
