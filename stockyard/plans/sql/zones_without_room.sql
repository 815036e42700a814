SELECT physical_zone_id, sum(quantity)::BIGINT AS units, capacity_volume,
       units = capacity_volume AS exactly_full
FROM physical_zones JOIN stock USING (physical_zone_id)
GROUP BY physical_zone_id, capacity_volume
HAVING units >= capacity_volume
