WITH names (table_name, id, name) AS (
    SELECT 'warehouses', warehouse_id, name FROM warehouses
    UNION ALL SELECT 'employees', employee_id, name FROM employees
    UNION ALL SELECT 'products', product_ref, name FROM products
)
SELECT table_name, min(name) AS shared_name, count(*) AS record_count,
       count(DISTINCT name) AS spelling_count, min(id) AS first_id
FROM names
GROUP BY table_name, lower(rtrim(name, ' '))
HAVING record_count > 1
