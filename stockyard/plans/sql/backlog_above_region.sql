WITH backlogs AS (
-- include plans/warehouse_backlogs
)
SELECT min(name) AS WarehouseName
FROM backlogs
GROUP BY lower(rtrim(name, ' ')), region_peak
HAVING sum(order_count) > region_peak
