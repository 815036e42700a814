SELECT product_ref, month(registration_date)::INT AS "month", sum(quantity)::BIGINT AS units
FROM sales_order_lines JOIN sales_orders USING (order_id)
GROUP BY ALL
