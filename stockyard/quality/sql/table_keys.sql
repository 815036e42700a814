-- Continues the WITH list of typed_cells: stored and incoming keys, and the keys pointed at.
, stored_keys (table_name, row_key) AS (
    SELECT 'geographic_zones', id_geo_zone::VARCHAR FROM geographic_zones
    UNION SELECT 'carriers', unnest(transports).carrier_id::VARCHAR FROM dispatch_notes
    UNION SELECT 'warehouses', warehouse_id::VARCHAR FROM warehouses
    UNION SELECT 'physical_zones', physical_zone_id::VARCHAR FROM physical_zones
    UNION SELECT 'employees', employee_id::VARCHAR FROM employees
    UNION SELECT 'customers', customer_id::VARCHAR FROM sales_orders
    UNION SELECT 'products', product_ref::VARCHAR FROM products
    UNION SELECT 'price_history', unnest(price_history).history_id::VARCHAR FROM products
    UNION SELECT 'stock_definitions', warehouse_id || '|' || product_ref FROM stock_definitions
    UNION SELECT 'stock', physical_zone_id || '|' || product_ref FROM stock
    UNION SELECT 'sales_orders', order_id::VARCHAR FROM sales_orders
    UNION SELECT 'sales_order_lines', order_id || '|' || product_ref FROM sales_order_lines
    UNION SELECT 'dispatch_notes', dispatch_id::VARCHAR FROM dispatch_notes
    UNION SELECT 'dispatch_note_lines', concat_ws('|', dispatch_id, product_ref, physical_zone_id)
          FROM dispatch_note_lines
    UNION SELECT 'transports', unnest(transports).transport_id::VARCHAR FROM dispatch_notes
),
incoming_keys AS (
    SELECT row_id, table_name, string_agg(typed_value, '|' ORDER BY place) AS row_key
    FROM cells
    WHERE in_key
    GROUP BY row_id, table_name
    HAVING count(typed_value) = count(*)
),
parent_tables (column_name, parent) AS (
    VALUES ('id_geo_zone', 'geographic_zones'), ('carrier_id', 'carriers'),
    ('warehouse_id', 'warehouses'),
           ('physical_zone_id', 'physical_zones'), ('supervisor_id', 'employees'),
           ('salesperson_id', 'employees'), ('resp_employee_id', 'employees'),
           ('customer_id', 'customers'),
           ('product_ref', 'products'), ('order_id', 'sales_orders'),
           ('dispatch_id', 'dispatch_notes')
),
pointers AS (
    SELECT row_id, table_name, column_name AS rule, parent, typed_value AS parent_key
    FROM cells JOIN parent_tables USING (column_name)
    WHERE NOT (in_key AND parent = table_name)
      AND (table_name <> 'dispatch_note_lines' OR column_name = 'dispatch_id')
    UNION ALL
    SELECT row_id, table_name, 'physical_zone_id|product_ref', 'stock',
           typed['physical_zone_id'] || '|' || typed['product_ref']
    FROM judged
    WHERE table_name = 'dispatch_note_lines'
),
unstored_pointers AS (
    SELECT p.*
    FROM pointers p ANTI JOIN stored_keys s ON s.table_name = p.parent AND s.row_key = p.parent_key
    WHERE parent_key IS NOT NULL
)
