SELECT physical_zone_id, sum(quantity)::BIGINT AS units
FROM stock
GROUP BY physical_zone_id
QUALIFY rank() OVER (ORDER BY units DESC) = 1
