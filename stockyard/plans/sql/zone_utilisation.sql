SELECT physical_zone_id, warehouse_id,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       count(*) FILTER (quantity > 0) AS product_count,
       units / nullif(capacity_volume, 0)::DOUBLE AS fill_ratio,
       CASE WHEN units = 0 THEN 'empty'
            WHEN units = capacity_volume THEN 'full'
            WHEN units > capacity_volume THEN 'overfull'
            ELSE 'has_room' END AS fill_state
FROM physical_zones LEFT JOIN stock USING (physical_zone_id)
GROUP BY physical_zone_id, warehouse_id, capacity_volume
