WITH cohorts AS (
    SELECT customer_id, date_trunc('month', min(registration_date))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM sales_orders
    GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, registration_date)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM sales_orders JOIN cohorts USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
