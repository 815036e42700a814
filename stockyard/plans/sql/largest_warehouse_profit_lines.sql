WITH staff AS (
-- include plans/largest_warehouse_staff
),
profits AS (
-- include plans/seller_line_profits
)
SELECT EmployeeName, WarehouseName, ProductName, Profit, TotalOrders
FROM staff JOIN profits ON salesperson_id = employee_id
WHERE lower(rtrim(category, ' ')) = 'vendedor' AND Profit > 500
