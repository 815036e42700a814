WITH history AS (
-- include plans/flat_price_history
),
lines AS (
    SELECT order_id, l.product_ref, quantity::BIGINT AS quantity, current_sell_price, sell_price
    FROM sales_orders
    LEFT JOIN sales_order_lines l USING (order_id)
    LEFT JOIN products p ON p.product_ref = l.product_ref
    LEFT JOIN history h ON h.product_ref = l.product_ref AND start_date <= registration_date
                       AND coalesce(end_date, 'infinity') >= registration_date
    QUALIFY row_number() OVER (
        PARTITION BY order_id, l.product_ref ORDER BY start_date DESC, history_id DESC) = 1
)
SELECT order_id, count(product_ref) AS line_count, line_count - count(sell_price) AS unpriced_lines,
       sum(quantity * sell_price) AS historic_value,
       sum(quantity * current_sell_price) AS current_value
FROM lines
GROUP BY order_id
