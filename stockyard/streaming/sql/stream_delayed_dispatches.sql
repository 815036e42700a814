SELECT dispatch_id, order_id, (creation_date - registration_date)::INT AS delay_days,
       creation_time::TIME < TIME '10:00:00' AS in_morning
FROM dispatch_notes JOIN sales_orders USING (order_id)
WHERE delay_days > 10
