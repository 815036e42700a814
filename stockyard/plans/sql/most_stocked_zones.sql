WITH fullest AS (
    SELECT designation
    FROM warehouses JOIN physical_zones USING (warehouse_id) JOIN stock USING (physical_zone_id)
    WHERE lower(rtrim(name, ' ')) = 'xpto'
    GROUP BY physical_zone_id, designation
    HAVING sum(quantity) > 0
    QUALIFY rank() OVER (ORDER BY sum(quantity) DESC) = 1
)
SELECT designation AS PhysicalZoneDesignation, NULL AS Result FROM fullest
UNION ALL
SELECT NULL, 'ZONA FISICA SEM STOCK' WHERE NOT EXISTS (FROM fullest)
