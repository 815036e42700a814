WITH ranges AS (
    SELECT warehouse_id,
           list_sort(list_distinct(list(if(quantity > 0, product_ref, NULL)))) AS held,
           list_distinct(list(product_ref)) AS carried
    FROM warehouses
    LEFT JOIN physical_zones USING (warehouse_id)
    LEFT JOIN stock USING (physical_zone_id)
    GROUP BY warehouse_id
)
SELECT a.warehouse_id, b.warehouse_id AS other_warehouse_id,
       len(a.held) AS required_products,
       len(list_intersect(a.held, b.carried)) AS covered_products,
       required_products > 0 AND required_products = covered_products AS covers,
       required_products > 0 AND a.held = b.held AS same_range
FROM ranges a JOIN ranges b ON a.warehouse_id <> b.warehouse_id
