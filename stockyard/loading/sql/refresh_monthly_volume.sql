-- include quality/typed_cells
, firsts AS (
    SELECT table_name, typed['order_id']::BIGINT AS order_id,
           typed['product_ref']::BIGINT AS product_ref,
           typed['quantity']::INT AS quantity, typed['registration_date']::DATE AS registration_date
    FROM judged
    WHERE table_name IN ('sales_orders', 'sales_order_lines') AND fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, order_id, product_ref ORDER BY row_id) = 1
),
all_orders AS (
    SELECT order_id, registration_date FROM sales_orders
    UNION ALL
    SELECT order_id, registration_date
    FROM firsts ANTI JOIN sales_orders USING (order_id)
    WHERE table_name = 'sales_orders'
),
all_lines AS (
    SELECT order_id, product_ref, quantity, false AS added FROM sales_order_lines
    UNION ALL
    SELECT order_id, product_ref, quantity, true
    FROM firsts ANTI JOIN sales_order_lines USING (order_id, product_ref)
    WHERE table_name = 'sales_order_lines'
)
SELECT date_trunc('month', registration_date)::DATE AS month_start, product_ref,
       sum(quantity)::BIGINT AS units, count(*) AS line_count,
       count(*) FILTER (added) AS added_lines
FROM all_lines JOIN all_orders USING (order_id)
GROUP BY ALL
