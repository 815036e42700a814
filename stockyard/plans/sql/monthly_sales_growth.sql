WITH totals AS (
-- include plans/order_totals
),
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(registration_date)),
                                  max(registration_date)::TIMESTAMP,
                                  INTERVAL 1 MONTH))::DATE AS month_start
    FROM sales_orders
),
sales AS (
    SELECT warehouse_id, date_trunc('month', registration_date)::DATE AS month_start, revenue
    FROM sales_orders JOIN totals USING (order_id) JOIN employees ON employee_id = salesperson_id
),
monthly AS (
    SELECT warehouse_id, month_start, coalesce(sum(revenue), 0) AS revenue
    FROM (FROM warehouses, months) LEFT JOIN sales USING (warehouse_id, month_start)
    GROUP BY ALL
)
SELECT m.warehouse_id, m.month_start, m.revenue,
       sum(m.revenue) OVER (PARTITION BY m.warehouse_id, year(m.month_start) ORDER BY m.month_start)
           AS year_to_date,
       m.revenue::DOUBLE / nullif(earlier.revenue, 0)::DOUBLE AS growth
FROM monthly m
LEFT JOIN monthly earlier
  ON earlier.warehouse_id = m.warehouse_id AND earlier.month_start = m.month_start - INTERVAL 1 YEAR
