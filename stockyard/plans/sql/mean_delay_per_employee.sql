SELECT resp_employee_id, trunc(avg(creation_date - registration_date))::BIGINT AS mean_days
FROM dispatch_notes JOIN sales_orders USING (order_id)
GROUP BY resp_employee_id
