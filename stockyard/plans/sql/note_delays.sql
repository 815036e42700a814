SELECT dispatch_id, order_id, (creation_date - registration_date)::INT AS delay_days
FROM dispatch_notes JOIN sales_orders USING (order_id)
