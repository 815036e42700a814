SELECT product_ref, sum(quantity)::BIGINT AS units
FROM sales_order_lines
GROUP BY ALL
ORDER BY units DESC, product_ref
LIMIT 1
