WITH held AS (
-- include plans/on_hand
)
SELECT warehouse_id, product_ref, min_stock, on_hand
FROM stock_definitions JOIN held USING (warehouse_id, product_ref)
WHERE 2 * on_hand >= 3 * min_stock::BIGINT
