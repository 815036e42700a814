-- include quality/typed_cells
, customers AS (
    SELECT row_id, typed['customer_id']::BIGINT AS customer_id,
           nullif(lower(rtrim(typed['tax_id'], ' ')), '') AS tax_id,
           nullif(lower(rtrim(typed['mobile'], ' ')), '') AS mobile
    FROM judged
    WHERE table_name = 'customers' AND fault IS NULL
),
links (here, there) AS (
    SELECT a.row_id, b.row_id FROM customers a JOIN customers b USING (tax_id)
    UNION
    SELECT a.row_id, b.row_id FROM customers a JOIN customers b USING (mobile)
),
reached (row_id, origin) AS (
    SELECT row_id, row_id FROM customers
    UNION
    SELECT there, origin FROM reached JOIN links ON here = row_id WHERE there > origin
)
SELECT row_id, customer_id, min(origin) AS group_id,
       count(*) OVER (PARTITION BY group_id) AS group_size
FROM customers JOIN reached USING (row_id)
GROUP BY row_id, customer_id
