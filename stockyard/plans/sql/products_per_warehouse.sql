SELECT warehouse_id, count(DISTINCT product_ref) AS product_count
FROM stock JOIN physical_zones USING (physical_zone_id)
GROUP BY warehouse_id
