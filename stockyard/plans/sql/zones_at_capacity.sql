SELECT designation AS ZoneName, warehouse_id AS WarehouseCode
FROM physical_zones z
WHERE capacity_volume = (SELECT sum(quantity) FROM stock
    WHERE physical_zone_id = z.physical_zone_id)
