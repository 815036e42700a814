WITH contents AS (
    SELECT order_id, list([product_ref, quantity] ORDER BY product_ref) AS lines
    FROM sales_order_lines
    GROUP BY order_id
)
SELECT order_id, min(order_id) OVER alike AS original_order_id, count(*) OVER alike AS group_size,
       len(lines) AS line_count
FROM sales_orders JOIN contents USING (order_id)
WINDOW alike AS (PARTITION BY customer_id, salesperson_id, registration_date, lines)
QUALIFY order_id <> original_order_id
