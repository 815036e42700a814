SELECT order_id, salesperson_id, registration_date + 10 AS due_date,
       min(creation_date) AS first_dispatch_date
FROM sales_orders LEFT JOIN dispatch_notes USING (order_id)
WHERE lower(rtrim(status, ' ')) IS DISTINCT FROM 'cancelada'
  AND due_date < (SELECT max(registration_date) FROM sales_orders)
GROUP BY order_id, salesperson_id, due_date
HAVING first_dispatch_date IS NULL OR first_dispatch_date > due_date
