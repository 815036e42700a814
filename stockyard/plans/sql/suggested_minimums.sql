WITH picks AS (
    SELECT warehouse_id, product_ref, quantity,
           ((SELECT max(creation_date) FROM dispatch_notes) - creation_date) // 7 AS week
    FROM dispatch_note_lines
    JOIN dispatch_notes USING (dispatch_id)
    JOIN physical_zones USING (physical_zone_id)
),
calendar AS (
    SELECT DISTINCT warehouse_id, product_ref, unnest(range(52)) AS week
    FROM picks
    WHERE picks.week < 52
),
weekly AS (
    SELECT warehouse_id, product_ref, week, coalesce(sum(quantity), 0) AS units
    FROM calendar LEFT JOIN picks USING (warehouse_id, product_ref, week)
    GROUP BY ALL
)
SELECT warehouse_id, product_ref, avg(units) AS weekly_units,
       ceil(2 * avg(units) + 1.65 * sqrt(2) * stddev_pop(units))::BIGINT AS suggested_min, min_stock
FROM weekly LEFT JOIN stock_definitions USING (warehouse_id, product_ref)
GROUP BY warehouse_id, product_ref, min_stock
