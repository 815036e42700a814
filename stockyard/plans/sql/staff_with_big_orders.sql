WITH big AS (
-- include plans/orders_above_value
)
SELECT employee_id, name FROM employees SEMI JOIN big ON salesperson_id = employee_id
