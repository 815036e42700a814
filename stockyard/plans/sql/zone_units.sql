SELECT physical_zone_id, coalesce(sum(quantity), 0)::BIGINT AS units
FROM physical_zones LEFT JOIN stock USING (physical_zone_id)
GROUP BY physical_zone_id
