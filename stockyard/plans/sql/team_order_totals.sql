WITH above AS (
-- include plans/superiors
),
counts AS (
-- include plans/orders_per_employee
),
members AS (
    FROM above JOIN employees USING (employee_id) JOIN counts USING (employee_id)
    WHERE employee_id <> superior_id
)
SELECT boss.employee_id AS supervisor_id,
       count(*) FILTER (m.supervisor_id = boss.employee_id) AS direct_reports,
       count(m.employee_id) AS team_size,
       coalesce(sum(m.order_count), 0)::BIGINT AS team_orders,
       coalesce(sum(m.monthly_salary), 0) AS team_salaries
FROM employees boss LEFT JOIN members m ON m.superior_id = boss.employee_id
WHERE boss.employee_id IN (SELECT supervisor_id FROM employees)
GROUP BY boss.employee_id
