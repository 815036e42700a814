SELECT physical_zone_id, product_ref, quantity FROM stock
