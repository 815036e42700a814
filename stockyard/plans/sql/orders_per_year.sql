SELECT year(registration_date)::INT AS order_year, count(*) AS order_count
FROM sales_orders
GROUP BY ALL
