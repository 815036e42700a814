SELECT warehouse_id, date_trunc('week', registration_date)::DATE - days_back AS window_start,
       count(*) AS order_count,
       count(*) FILTER (lower(rtrim(status, ' ')) = 'pendente') AS pending_count
FROM (SELECT *, unnest([0, 7, 14, 21]) AS days_back FROM sales_orders)
JOIN employees ON employee_id = salesperson_id
GROUP BY warehouse_id, window_start
