WITH held AS (
-- include plans/on_hand
),
shortfalls AS (
-- include plans/stock_shortfalls
),
sources AS (
    SELECT s.warehouse_id, s.product_ref, there.warehouse_id AS source_warehouse_id,
           2 * 6371 * asin(sqrt(
               sin(radians(there.latitude - here.latitude) / 2) ^ 2
               + cos(radians(here.latitude)) * cos(radians(there.latitude))
                 * sin(radians(there.longitude - here.longitude) / 2) ^ 2)) AS distance_km
    FROM shortfalls s
    JOIN held h ON h.product_ref = s.product_ref AND h.warehouse_id <> s.warehouse_id
    LEFT JOIN stock_definitions d ON d.product_ref = h.product_ref
        AND d.warehouse_id = h.warehouse_id
    JOIN warehouses here ON here.warehouse_id = s.warehouse_id
    JOIN warehouses there ON there.warehouse_id = h.warehouse_id
    WHERE h.on_hand - coalesce(d.min_stock, 0) >= s.shortfall AND distance_km IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY s.warehouse_id, s.product_ref ORDER BY distance_km, source_warehouse_id) = 1
)
SELECT warehouse_id, product_ref, shortfall, source_warehouse_id, distance_km
FROM shortfalls LEFT JOIN sources USING (warehouse_id, product_ref)
