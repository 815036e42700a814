WITH revenues AS (
    SELECT product_ref, coalesce(sum(quantity::BIGINT * current_sell_price), 0) AS revenue
    FROM products LEFT JOIN sales_order_lines USING (product_ref)
    GROUP BY product_ref
)
SELECT product_ref, revenue, row_number() OVER ranking AS revenue_rank,
       sum(revenue) OVER ranking - revenue AS revenue_ahead,
       CASE WHEN 100 * revenue_ahead < 80 * sum(revenue) OVER () THEN 'A'
            WHEN 100 * revenue_ahead < 95 * sum(revenue) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM revenues
WINDOW ranking AS (ORDER BY revenue DESC, product_ref)
