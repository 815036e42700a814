SELECT supervisor_id AS employee_id
FROM employees
WHERE supervisor_id IS NOT NULL
GROUP BY supervisor_id
