SELECT warehouse_id, warehouses.name, count(*) AS order_count,
       max(if(lower(rtrim(designation, ' ')) = 'porto', count(*), 0)) OVER () AS region_peak
FROM warehouses
LEFT JOIN geographic_zones USING (id_geo_zone)
JOIN employees USING (warehouse_id)
JOIN sales_orders ON salesperson_id = employee_id
WHERE lower(rtrim(status, ' ')) = 'pendente'
  AND registration_date BETWEEN DATE '2018-03-01' AND DATE '2018-10-15'
GROUP BY warehouse_id, warehouses.name, designation
