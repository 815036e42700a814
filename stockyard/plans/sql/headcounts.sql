SELECT warehouse_id, count(*) AS employee_count FROM employees GROUP BY warehouse_id
