WITH totals AS (
-- include plans/order_totals
),
staff AS (
    SELECT employee_id, warehouse_id, supervisor_id, count(order_id) AS order_count,
           coalesce(sum(revenue), 0) AS revenue
    FROM employees
    LEFT JOIN sales_orders ON salesperson_id = employee_id
    LEFT JOIN totals USING (order_id)
    GROUP BY ALL
)
SELECT e.employee_id, e.warehouse_id, e.order_count, e.revenue,
       rank() OVER (PARTITION BY e.warehouse_id ORDER BY e.revenue DESC) AS warehouse_rank,
       boss.revenue AS supervisor_revenue, e.revenue > boss.revenue AS outsells
FROM staff e LEFT JOIN staff boss ON boss.employee_id = e.supervisor_id
WHERE e.order_count > 0
