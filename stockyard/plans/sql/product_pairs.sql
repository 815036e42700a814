WITH lines AS (SELECT *, count(*) OVER (PARTITION BY product_ref) AS orders FROM sales_order_lines)
SELECT a.product_ref AS product_a, b.product_ref AS product_b, count(*) AS orders_both,
       a.orders AS orders_a, b.orders AS orders_b
FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.product_ref < b.product_ref
GROUP BY ALL
