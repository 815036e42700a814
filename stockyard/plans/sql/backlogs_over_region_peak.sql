WITH backlogs AS (
-- include plans/warehouse_backlogs
)
SELECT warehouse_id, order_count, region_peak FROM backlogs WHERE order_count > region_peak
