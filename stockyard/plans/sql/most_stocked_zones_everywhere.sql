WITH fullest AS (
    SELECT warehouse_id, physical_zone_id, designation, sum(quantity)::BIGINT AS total
    FROM physical_zones JOIN stock USING (physical_zone_id)
    GROUP BY warehouse_id, physical_zone_id, designation
    HAVING total > 0
    QUALIFY rank() OVER (PARTITION BY warehouse_id ORDER BY total DESC) = 1
)
SELECT warehouse_id, physical_zone_id, designation, coalesce(total, 0) AS units,
       if(total IS NULL, 'ZONA FISICA SEM STOCK', NULL) AS message
FROM warehouses LEFT JOIN fullest USING (warehouse_id)
