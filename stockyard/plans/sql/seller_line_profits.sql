SELECT salesperson_id, name AS ProductName,
       (quantity::BIGINT * (current_sell_price - purchase_price))::DECIMAL(22, 2) AS Profit
FROM sales_order_lines JOIN sales_orders USING (order_id) LEFT JOIN products USING (product_ref)
