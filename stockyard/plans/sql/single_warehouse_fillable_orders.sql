WITH held AS (
-- include plans/on_hand
),
lines AS (
    SELECT order_id, product_ref, quantity, count(*) OVER (PARTITION BY order_id) AS line_count
    FROM sales_order_lines JOIN sales_orders USING (order_id)
    WHERE lower(rtrim(status, ' ')) = 'pendente'
),
able AS (
    SELECT order_id, warehouse_id
    FROM lines JOIN held USING (product_ref)
    GROUP BY order_id, warehouse_id, line_count
    HAVING count(*) FILTER (on_hand >= quantity) = line_count
)
SELECT order_id, line_count, count(DISTINCT warehouse_id) AS warehouse_count,
       min(warehouse_id) AS first_warehouse_id
FROM lines LEFT JOIN able USING (order_id)
GROUP BY ALL
