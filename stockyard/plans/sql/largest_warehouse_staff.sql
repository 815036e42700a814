WITH largest AS (
-- include plans/largest_warehouse
)
SELECT e.employee_id, e.category, e.name AS EmployeeName, warehouses.name AS WarehouseName,
       count(order_id) AS TotalOrders
FROM largest
JOIN warehouses USING (warehouse_id)
JOIN employees e USING (warehouse_id)
ANTI JOIN employees below ON below.supervisor_id = e.employee_id
LEFT JOIN sales_orders ON salesperson_id = e.employee_id
GROUP BY ALL
