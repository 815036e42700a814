SELECT order_id, registration_date, (current_date - registration_date)::INT AS age_days
FROM sales_orders
WHERE lower(rtrim(status, ' ')) = 'pendente'
