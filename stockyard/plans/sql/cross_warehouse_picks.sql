SELECT e.warehouse_id AS selling_warehouse_id, z.warehouse_id AS picking_warehouse_id,
       sum(quantity)::BIGINT AS units, count(DISTINCT order_id) AS order_count,
       units / nullif(sum(units) OVER (PARTITION BY e.warehouse_id), 0) AS unit_share
FROM dispatch_note_lines
JOIN physical_zones z USING (physical_zone_id)
JOIN dispatch_notes USING (dispatch_id)
JOIN sales_orders USING (order_id)
JOIN employees e ON employee_id = salesperson_id
GROUP BY e.warehouse_id, z.warehouse_id
