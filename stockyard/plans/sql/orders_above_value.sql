WITH totals AS (
-- include plans/order_totals
)
SELECT order_id, salesperson_id, revenue
FROM sales_orders JOIN totals USING (order_id)
WHERE year(registration_date) = 2015 AND revenue > 1000
