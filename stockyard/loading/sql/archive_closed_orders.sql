WITH trips AS (
    SELECT order_id, unnest(transports).transport_datetime AS started FROM dispatch_notes
),
active AS (
    SELECT order_id FROM dispatch_notes WHERE (creation_date < '2019-01-01') IS NOT TRUE
    UNION SELECT order_id FROM trips WHERE (started < '2019-01-01') IS NOT TRUE
),
places AS (
    SELECT order_id, year(registration_date)::INT AS order_year,
           lower(rtrim(status, ' ')) IN ('processada', 'cancelada')
               AND registration_date < '2019-01-01' AND active.order_id IS NULL AS closed
    FROM sales_orders LEFT JOIN active USING (order_id)
),
members AS (
    SELECT 'sales_orders' AS table_name, order_id FROM sales_orders
    UNION ALL SELECT 'sales_order_lines', order_id FROM sales_order_lines
    UNION ALL SELECT 'dispatch_notes', order_id FROM dispatch_notes
    UNION ALL SELECT 'dispatch_note_lines', order_id
              FROM dispatch_note_lines LEFT JOIN dispatch_notes USING (dispatch_id)
    UNION ALL SELECT 'transports', order_id FROM trips
)
SELECT table_name, order_year, count(*) FILTER (closed IS NOT TRUE) AS live_rows,
       count(*) FILTER (closed) AS archived_rows
FROM members LEFT JOIN places USING (order_id) GROUP BY ALL
