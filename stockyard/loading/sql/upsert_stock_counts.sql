-- include quality/typed_cells
, counts AS (
-- include loading/latest_stock_counts
),
usable AS (
    FROM counts
    SEMI JOIN physical_zones USING (physical_zone_id)
    SEMI JOIN products USING (product_ref)
)
SELECT physical_zone_id, product_ref, coalesce(counted, quantity) AS quantity,
       CASE WHEN quantity IS NULL THEN 'inserted' WHEN counted <> quantity THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM stock FULL JOIN usable USING (physical_zone_id, product_ref)
