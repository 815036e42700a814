SELECT CASE grouping(w.id_geo_zone, w.warehouse_id, order_year)
           WHEN 0 THEN 'year' WHEN 1 THEN 'warehouse' WHEN 3 THEN 'zone' ELSE 'total' END
               AS group_level,
       w.id_geo_zone, w.warehouse_id, order_year,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(quantity::BIGINT * current_sell_price), 0) AS revenue,
       coalesce(sum(quantity::BIGINT * (current_sell_price - purchase_price)), 0) AS profit
FROM (SELECT *, year(registration_date)::INT AS order_year FROM sales_orders)
JOIN employees e ON employee_id = salesperson_id
JOIN warehouses w ON w.warehouse_id = e.warehouse_id
LEFT JOIN sales_order_lines USING (order_id)
LEFT JOIN products USING (product_ref)
GROUP BY ROLLUP (w.id_geo_zone, w.warehouse_id, order_year)
HAVING order_count > 0
