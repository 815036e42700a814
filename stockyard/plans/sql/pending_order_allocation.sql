WITH held AS (
-- include plans/on_hand
)
SELECT order_id, product_ref, warehouse_id, quantity,
       (sum(quantity) OVER queue - quantity)::BIGINT AS units_ahead,
       greatest(0, least(quantity, coalesce(on_hand, 0) - units_ahead)) AS allocated
FROM sales_order_lines
JOIN sales_orders USING (order_id)
JOIN employees ON employee_id = salesperson_id
LEFT JOIN held USING (warehouse_id, product_ref)
WHERE lower(rtrim(status, ' ')) = 'pendente'
WINDOW queue AS (PARTITION BY warehouse_id, product_ref ORDER BY registration_date, order_id)
