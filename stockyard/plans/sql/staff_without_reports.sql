SELECT e.employee_id, e.name
FROM employees e
ANTI JOIN employees below ON below.supervisor_id = e.employee_id
