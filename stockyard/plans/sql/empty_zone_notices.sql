SELECT physical_zone_id, 'ZONA FISICA SEM STOCK' AS Result
FROM physical_zones ANTI JOIN (FROM stock WHERE quantity > 0) USING (physical_zone_id)
