WITH delays AS (
    SELECT warehouse_id, year(registration_date)::INT AS order_year,
           list_sort(list((creation_date - registration_date)::INT)) AS days
    FROM dispatch_notes
    JOIN sales_orders USING (order_id)
    JOIN employees ON employee_id = salesperson_id
    WHERE creation_date IS NOT NULL
    GROUP BY ALL
)
SELECT warehouse_id, order_year, len(days) AS note_count,
       len([d FOR d IN days IF d > 10]) AS late_notes,
       days[(note_count * 50 + 99) // 100] AS median_days,
       days[(note_count * 90 + 99) // 100] AS p90_days,
       days[(note_count * 99 + 99) // 100] AS p99_days,
       list_avg(days) AS mean_days
FROM delays
