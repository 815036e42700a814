SELECT row_number() OVER (ORDER BY sum(quantity) DESC, product_ref)::INT AS sales_rank, product_ref,
       name AS product_name, sum(quantity)::BIGINT AS units, count(*) AS line_count
FROM sales_order_lines LEFT JOIN products USING (product_ref)
GROUP BY product_ref, name
QUALIFY sales_rank <= 10
