SELECT order_id, product_ref, strftime(registration_date, '%Y-%m') AS order_month,
       registration_date,
       customer_id, salesperson_id, warehouse_id, status, quantity,
       (quantity::BIGINT * current_sell_price)::DECIMAL(21, 2) AS line_value,
       (quantity::BIGINT * (current_sell_price - purchase_price))::DECIMAL(22, 2) AS profit
FROM sales_order_lines
JOIN sales_orders USING (order_id)
JOIN products USING (product_ref)
JOIN employees ON employee_id = salesperson_id
