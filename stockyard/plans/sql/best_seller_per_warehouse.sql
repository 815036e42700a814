WITH winners AS (
    SELECT warehouse_id, product_ref, sum(quantity)::BIGINT AS units_sold
    FROM sales_order_lines
    JOIN sales_orders USING (order_id)
    JOIN employees ON employee_id = salesperson_id
    GROUP BY warehouse_id, product_ref
    QUALIFY row_number() OVER (PARTITION BY warehouse_id ORDER BY units_sold DESC, product_ref) = 1
),
shelves AS (SELECT * FROM stock JOIN physical_zones USING (physical_zone_id) WHERE quantity > 0)
SELECT warehouse_id, product_ref, units_sold, physical_zone_id, quantity AS zone_quantity
FROM winners LEFT JOIN shelves USING (warehouse_id, product_ref)
