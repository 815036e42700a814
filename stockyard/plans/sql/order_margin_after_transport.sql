WITH transports AS (
-- include plans/flat_transports
),
lines AS (
-- include plans/line_amounts
),
terms AS (
    SELECT order_id, profit, 0 AS cost FROM lines
    UNION ALL
    SELECT order_id, 0, hours_used * cost_per_hour FROM transports
    UNION ALL
    SELECT order_id, 0, 0 FROM sales_orders
)
SELECT order_id, sum(profit) AS gross_profit, sum(cost) AS transport_cost,
       gross_profit - transport_cost AS net_profit, count(profit + cost) = count(*) AS is_complete
FROM terms SEMI JOIN sales_orders USING (order_id)
GROUP BY order_id
