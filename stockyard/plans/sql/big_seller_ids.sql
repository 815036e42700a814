WITH big AS (
-- include plans/staff_with_big_orders
),
clean AS (
-- include plans/staff_who_never_sold
)
SELECT employee_id FROM big INTERSECT SELECT employee_id FROM clean
