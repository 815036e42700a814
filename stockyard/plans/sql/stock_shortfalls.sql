WITH held AS (
-- include plans/on_hand
)
SELECT warehouse_id, product_ref, min_stock, coalesce(on_hand, 0) AS on_hand,
       min_stock - coalesce(on_hand, 0) AS shortfall,
       (shortfall * purchase_price)::DECIMAL(38, 2) AS reorder_cost
FROM stock_definitions
LEFT JOIN held USING (warehouse_id, product_ref)
LEFT JOIN products USING (product_ref)
WHERE shortfall > 0
