SELECT dispatch_id, creation_date, creation_time, resp_employee_id, order_id
FROM dispatch_notes JOIN sales_orders USING (order_id)
WHERE creation_date BETWEEN DATE '2018-06-01' AND DATE '2018-08-31'
  AND creation_time::TIME < TIME '10:00:00'
  AND creation_date > registration_date + 10
