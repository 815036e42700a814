SELECT order_id, sum(quantity)::BIGINT AS units,
       sum(quantity::BIGINT * current_sell_price) AS revenue
FROM sales_orders
LEFT JOIN sales_order_lines USING (order_id)
LEFT JOIN products USING (product_ref)
GROUP BY order_id
