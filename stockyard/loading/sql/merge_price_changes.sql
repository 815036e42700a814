-- include quality/typed_cells
, history AS (
-- include plans/flat_price_history
),
pool AS (
    SELECT *, false AS is_incoming FROM history
    UNION ALL BY NAME
    SELECT typed['product_ref']::BIGINT AS product_ref,
           typed['sell_price']::DECIMAL(10, 2) AS sell_price,
           typed['start_date']::DATE AS start_date, typed['end_date']::DATE AS end_date,
           received_at, row_id, true AS is_incoming
    FROM judged
    WHERE table_name = 'price_history' AND fault IS NULL
),
kept AS (
    FROM pool SEMI JOIN products USING (product_ref)
    QUALIFY row_number() OVER (PARTITION BY product_ref, start_date
                               ORDER BY is_incoming DESC, received_at DESC, row_id DESC,
                               history_id DESC) = 1
)
SELECT product_ref, start_date,
       least(end_date, lead(start_date) OVER (PARTITION BY product_ref ORDER BY start_date) - 1)
           AS end_date,
       sell_price, is_incoming
FROM kept
