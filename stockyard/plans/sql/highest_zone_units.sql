SELECT max(total)::BIGINT AS units
FROM (SELECT sum(quantity) AS total FROM stock GROUP BY physical_zone_id)
