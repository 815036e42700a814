WITH notes AS (FROM dispatch_notes JOIN sales_orders USING (order_id))
SELECT dispatch_id, order_id, 'before_order' AS finding
FROM notes
WHERE creation_date < registration_date
UNION ALL
SELECT dispatch_id, order_id, 'order_cancelled'
FROM notes
WHERE lower(rtrim(status, ' ')) = 'cancelada'
UNION ALL
SELECT DISTINCT dispatch_id, order_id, 'transport_before_note'
FROM (SELECT *, unnest(transports).transport_datetime AS departure FROM notes)
WHERE departure < creation_date
