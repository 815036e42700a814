WITH transports AS (
-- include plans/flat_transports
)
SELECT carrier_id, date_trunc('month', transport_datetime)::DATE AS month_start,
       count(*) AS transport_count, count(DISTINCT dispatch_id) AS dispatch_count,
       count(*) - count(hours_used) AS untimed_count,
       coalesce(sum(hours_used), 0) AS total_hours,
       coalesce(sum(hours_used * cost_per_hour), 0) AS total_cost
FROM transports
GROUP BY carrier_id, month_start
