WITH spans AS (
    SELECT warehouse_id, registration_date AS opens,
           greatest(coalesce(min(creation_date), 'infinity'), registration_date) AS closes
    FROM sales_orders
    JOIN employees ON employee_id = salesperson_id
    LEFT JOIN dispatch_notes USING (order_id)
    WHERE lower(rtrim(status, ' ')) IS DISTINCT FROM 'cancelada'
    GROUP BY order_id, warehouse_id, registration_date
),
days AS (
    SELECT unnest(generate_series(min(registration_date), max(registration_date),
                                  INTERVAL 1 DAY))::DATE AS calendar_date
    FROM sales_orders
),
openings AS (SELECT warehouse_id, opens AS calendar_date, count(*) AS n FROM spans GROUP BY ALL),
closings AS (SELECT warehouse_id, closes AS calendar_date, count(*) AS n FROM spans GROUP BY ALL)
SELECT warehouse_id, calendar_date, coalesce(openings.n, 0) AS opened,
       coalesce(closings.n, 0) AS closed,
       sum(opened - closed) OVER (PARTITION BY warehouse_id ORDER BY calendar_date)::BIGINT
           AS open_orders
FROM (FROM (SELECT DISTINCT warehouse_id FROM spans), days)
LEFT JOIN openings USING (warehouse_id, calendar_date)
LEFT JOIN closings USING (warehouse_id, calendar_date)
