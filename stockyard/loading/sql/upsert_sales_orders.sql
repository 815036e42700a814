-- include quality/typed_cells
, versions AS (
    SELECT typed['order_id']::BIGINT AS order_id,
           typed['registration_date']::DATE AS registration_date,
           typed['customer_id']::BIGINT AS customer_id,
           typed['salesperson_id']::BIGINT AS salesperson_id,
           typed['status'] AS status
    FROM judged SEMI JOIN employees ON employee_id = typed['salesperson_id']::BIGINT
    WHERE table_name = 'sales_orders' AND fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, row_id DESC) = 1
)
SELECT *,
       if(order_id IN (SELECT order_id FROM sales_orders), 'replaced', 'inserted') AS merge_action
FROM versions
UNION ALL
SELECT *, 'kept' FROM sales_orders ANTI JOIN versions USING (order_id)
