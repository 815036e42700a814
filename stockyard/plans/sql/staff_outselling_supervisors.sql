WITH counts AS (
-- include plans/orders_per_employee
),
teams AS (
    SELECT supervisor_id, bool_or(monthly_salary BETWEEN 1000 AND 3000) AS in_band
    FROM employees
    GROUP BY supervisor_id
)
SELECT name
FROM counts LEFT JOIN teams ON supervisor_id = employee_id
QUALIFY supervisor_id IS NULL AND order_count > max(if(in_band, order_count, 0)) OVER ()
