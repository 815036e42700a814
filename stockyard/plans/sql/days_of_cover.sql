WITH held AS (
-- include plans/on_hand
),
picked AS (
    SELECT warehouse_id, product_ref, sum(quantity)::BIGINT AS picked_units
    FROM dispatch_note_lines
    JOIN dispatch_notes USING (dispatch_id)
    JOIN physical_zones USING (physical_zone_id)
    WHERE creation_date >= (SELECT max(creation_date) - 89 FROM dispatch_notes)
    GROUP BY ALL
)
SELECT warehouse_id, product_ref, picked_units, coalesce(on_hand, 0) AS on_hand,
       coalesce(on_hand, 0) * 90 / picked_units AS cover_days
FROM picked LEFT JOIN held USING (warehouse_id, product_ref)
WHERE picked_units > 0
