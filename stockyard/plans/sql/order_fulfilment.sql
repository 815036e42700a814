WITH sent AS (
    SELECT order_id, product_ref, sum(quantity) AS units
    FROM dispatch_note_lines JOIN dispatch_notes USING (dispatch_id)
    GROUP BY ALL
)
SELECT order_id, product_ref, coalesce(quantity, 0)::BIGINT AS ordered_units,
       coalesce(units, 0)::BIGINT AS dispatched_units,
       CASE WHEN ordered_units = 0 THEN 'not_ordered' WHEN dispatched_units = 0
           THEN 'not_dispatched'
            WHEN dispatched_units < ordered_units THEN 'short' ELSE 'excess' END AS finding
FROM sales_order_lines FULL JOIN sent USING (order_id, product_ref)
WHERE ordered_units <> dispatched_units
