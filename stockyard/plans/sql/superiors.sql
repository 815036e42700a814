WITH RECURSIVE superiors (employee_id, superior_id) AS (
    SELECT employee_id, supervisor_id FROM employees
    UNION
    SELECT s.employee_id, e.supervisor_id
    FROM superiors s
    JOIN employees e ON e.employee_id = s.superior_id
)
FROM superiors
