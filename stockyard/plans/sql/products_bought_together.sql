WITH pairs AS (
-- include plans/product_pairs
)
SELECT *,
       orders_both * (SELECT count(DISTINCT order_id)
           FROM sales_order_lines) / (orders_a * orders_b) AS lift
FROM pairs
WHERE orders_both >= 5
