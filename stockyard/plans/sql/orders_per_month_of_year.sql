SELECT month(registration_date)::INT AS "month", count(*) AS order_count
FROM sales_orders
GROUP BY ALL
