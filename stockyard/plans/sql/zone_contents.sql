SELECT physical_zone_id, designation, product_ref, quantity
FROM physical_zones LEFT JOIN stock USING (physical_zone_id)
