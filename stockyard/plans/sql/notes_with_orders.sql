SELECT * EXCLUDE (transports) FROM dispatch_notes SEMI JOIN sales_orders USING (order_id)
