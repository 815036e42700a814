SELECT employee_id, name
FROM employees
WHERE NOT EXISTS (
    FROM products JOIN sales_order_lines USING (product_ref) JOIN sales_orders USING (order_id)
    WHERE salesperson_id = employee_id AND lower(rtrim(products.name, ' ')) = 'produto espetacular.'
)
