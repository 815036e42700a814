WITH held AS (SELECT product_ref, sum(quantity)::BIGINT AS units FROM stock GROUP BY ALL),
sold AS (
    SELECT product_ref, registration_date FROM sales_order_lines JOIN sales_orders USING (order_id)
),
recent AS (
    FROM sold WHERE registration_date >= (SELECT max(registration_date) - 364 FROM sales_orders)
)
SELECT product_ref, units,
       (SELECT max(registration_date) FROM sold WHERE product_ref = held.product_ref)
           AS last_order_date,
       (units * purchase_price)::DECIMAL(38, 2) AS cost_value
FROM held ANTI JOIN recent USING (product_ref) LEFT JOIN products USING (product_ref)
WHERE units > 0
