SELECT order_id, product_ref,
       (quantity::BIGINT * current_sell_price)::DECIMAL(21, 2) AS line_value,
       (quantity::BIGINT * (current_sell_price - purchase_price))::DECIMAL(22, 2) AS profit
FROM sales_order_lines LEFT JOIN products USING (product_ref)
