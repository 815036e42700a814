SELECT warehouse_id,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       count(DISTINCT product_ref) FILTER (quantity > 0) AS product_count,
       coalesce(sum(quantity * purchase_price::DECIMAL(20, 2)), 0) AS cost_value,
       coalesce(sum(quantity * current_sell_price::DECIMAL(20, 2)), 0) AS sell_value,
       coalesce(sum(quantity) FILTER (purchase_price + current_sell_price IS NULL), 0)::BIGINT
           AS unpriced_units
FROM warehouses
LEFT JOIN physical_zones USING (warehouse_id)
LEFT JOIN stock USING (physical_zone_id)
LEFT JOIN products USING (product_ref)
GROUP BY warehouse_id
