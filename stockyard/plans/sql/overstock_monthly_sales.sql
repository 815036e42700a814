WITH overstocked AS (
-- include plans/overstocked_positions
)
SELECT min(name) AS ProductName, month(registration_date)::INT AS "Month",
       sum(quantity)::BIGINT AS MonthlyVolume
FROM products
SEMI JOIN overstocked USING (product_ref)
JOIN sales_order_lines USING (product_ref)
JOIN sales_orders USING (order_id)
WHERE year(registration_date) = 2019
GROUP BY lower(rtrim(name, ' ')), "Month"
