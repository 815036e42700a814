WITH names AS (
    SELECT lower(rtrim(name, ' ')) AS name_key, min(name) AS WarehouseName
    FROM warehouses
    GROUP BY ALL
),
fullest AS (
    SELECT lower(rtrim(name, ' ')) AS name_key, designation, sum(quantity) AS total
    FROM warehouses JOIN physical_zones USING (warehouse_id) JOIN stock USING (physical_zone_id)
    GROUP BY name_key, physical_zone_id, designation
    HAVING total > 0
    QUALIFY rank() OVER (PARTITION BY name_key ORDER BY total DESC) = 1
)
SELECT WarehouseName, designation AS PhysicalZoneDesignation,
       if(total IS NULL, 'ZONA FISICA SEM STOCK', NULL) AS Result
FROM names LEFT JOIN fullest USING (name_key)
