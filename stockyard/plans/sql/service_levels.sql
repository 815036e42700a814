WITH timely AS (
    SELECT order_id, product_ref, sum(quantity) AS sent
    FROM dispatch_note_lines
    JOIN dispatch_notes USING (dispatch_id)
    JOIN sales_orders USING (order_id)
    WHERE creation_date <= registration_date + 10
    GROUP BY ALL
),
served AS (
    SELECT order_id, bool_and(coalesce(sent, 0) >= quantity) AS complete,
           sum(quantity) AS ordered, sum(least(quantity, coalesce(sent, 0))) AS filled
    FROM sales_order_lines LEFT JOIN timely USING (order_id, product_ref)
    GROUP BY order_id
)
SELECT warehouse_id, date_trunc('month', registration_date)::DATE AS month_start,
       count(*) AS order_count,
       avg(complete::INT) AS on_time_in_full, sum(filled) / sum(ordered) AS fill_rate
FROM served JOIN sales_orders USING (order_id) JOIN employees ON employee_id = salesperson_id
WHERE lower(rtrim(status, ' ')) IS DISTINCT FROM 'cancelada'
GROUP BY warehouse_id, month_start
