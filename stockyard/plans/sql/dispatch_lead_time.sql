SELECT min(name) AS EmployeeName,
       trunc(avg(creation_date - registration_date))::BIGINT AS AverageProcessingDays,
       count(*) AS TotalDispatches
FROM dispatch_notes
JOIN sales_orders USING (order_id)
JOIN employees ON employee_id = resp_employee_id
WHERE lower(rtrim(category, ' ')) IN ('fiel de armazem', 'motorista')
GROUP BY lower(rtrim(name, ' '))
HAVING TotalDispatches > 1
