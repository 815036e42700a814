WITH RECURSIVE pairs AS (
-- include plans/product_pairs
),
links AS (
    SELECT unnest([product_a, product_b]) AS here, unnest([product_b, product_a]) AS there
    FROM pairs
    WHERE orders_both >= 3 AND 10 * orders_both >= greatest(orders_a, orders_b)
),
reached (product_ref, origin) AS (
    SELECT DISTINCT product_ref, product_ref FROM sales_order_lines
    UNION
    SELECT there, origin FROM reached JOIN links ON here = product_ref WHERE there > origin
)
SELECT product_ref, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM reached
GROUP BY product_ref
