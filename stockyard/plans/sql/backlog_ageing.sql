WITH totals AS (
-- include plans/order_totals
),
aged AS (SELECT *, max(registration_date) OVER () - registration_date AS age FROM sales_orders)
SELECT warehouse_id,
       CASE WHEN age <= 10 THEN '0-10' WHEN age <= 30 THEN '11-30' WHEN age <= 90 THEN '31-90'
            WHEN age <= 365 THEN '91-365' ELSE '366+' END AS age_band,
       count(*) AS order_count, min(registration_date) AS oldest_date,
       coalesce(sum(revenue), 0) AS backlog_value
FROM aged JOIN totals USING (order_id) JOIN employees ON employee_id = salesperson_id
WHERE lower(rtrim(status, ' ')) = 'pendente'
GROUP BY warehouse_id, age_band
