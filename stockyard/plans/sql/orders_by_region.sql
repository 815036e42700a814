SELECT order_id, warehouse_id, warehouses.name AS warehouse_name, designation AS region
FROM geographic_zones
JOIN warehouses USING (id_geo_zone)
JOIN employees USING (warehouse_id)
JOIN sales_orders ON salesperson_id = employee_id
