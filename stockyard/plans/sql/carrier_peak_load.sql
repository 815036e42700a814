WITH transports AS (
-- include plans/flat_transports
),
changes AS (
    SELECT carrier_id, transport_datetime AS instant, 1 AS change
    FROM transports
    WHERE hours_used > 0
    UNION ALL
    SELECT carrier_id, transport_datetime + to_seconds((hours_used * 3600)::BIGINT), -1
    FROM transports
    WHERE hours_used > 0
),
loads AS (
    SELECT *, sum(change) OVER (PARTITION BY carrier_id ORDER BY instant) AS under_way FROM changes
)
SELECT carrier_id, count(*) // 2 AS transport_count, max(under_way)::BIGINT AS peak_transports,
       first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM loads
GROUP BY carrier_id
