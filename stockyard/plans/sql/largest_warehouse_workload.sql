WITH staff AS (
-- include plans/largest_warehouse_staff
)
SELECT EmployeeName, WarehouseName, TotalOrders FROM staff
