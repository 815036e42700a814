SELECT employee_id, name, count(order_id) AS order_count
FROM employees LEFT JOIN sales_orders ON salesperson_id = employee_id
GROUP BY ALL
