WITH history AS (
-- include plans/flat_price_history
)
SELECT history_id, product_ref, sell_price, start_date, end_date
FROM history
WHERE end_date IS NULL OR end_date >= (SELECT max(registration_date) FROM sales_orders)
