WITH sent AS (
    SELECT order_id, product_ref, sum(quantity) AS sent
    FROM dispatch_note_lines JOIN dispatch_notes USING (dispatch_id) GROUP BY ALL
),
wanted AS (
    SELECT order_id, product_ref, warehouse_id, quantity - coalesce(sent, 0) AS units,
           sum(units) OVER (PARTITION BY warehouse_id, product_ref
                            ORDER BY registration_date, order_id) AS wanted_to
    FROM sales_order_lines JOIN sales_orders USING (order_id)
    JOIN employees ON employee_id = salesperson_id
    LEFT JOIN sent USING (order_id, product_ref)
    WHERE lower(rtrim(status, ' ')) = 'pendente' AND units > 0
),
shelves AS (
    SELECT physical_zone_id, product_ref, warehouse_id, quantity,
           sum(quantity) OVER (PARTITION BY warehouse_id, product_ref
                               ORDER BY physical_zone_id) AS held_to
    FROM stock JOIN physical_zones USING (physical_zone_id) WHERE quantity > 0
)
SELECT order_id, product_ref, physical_zone_id, warehouse_id,
       (least(wanted_to, held_to) - greatest(wanted_to - units, held_to - quantity))::BIGINT
           AS picked_units,
       greatest(held_to - wanted_to, 0)::BIGINT AS left_in_zone
FROM wanted JOIN shelves USING (warehouse_id, product_ref)
WHERE picked_units > 0
