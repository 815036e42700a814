-- The declared columns, stated apart from schema.py so that the tests notice a slip in either.
SELECT *, presence = 'key' AS in_key, presence <> 'optional' AS required
FROM (VALUES
    ('geographic_zones', 1, 'id_geo_zone', 'bigint', NULL, 'key'),
    ('geographic_zones', 2, 'designation', 'text', 100, 'required'),
    ('carriers', 1, 'carrier_id', 'bigint', NULL, 'key'),
    ('carriers', 2, 'name', 'text', 100, 'required'),
    ('carriers', 3, 'nif', 'text', 20, 'required'),
    ('carriers', 4, 'phone', 'text', 20, 'optional'),
    ('carriers', 5, 'cost_per_hour', 'decimal(10,2)', NULL, 'required'),
    ('warehouses', 1, 'warehouse_id', 'bigint', NULL, 'key'),
    ('warehouses', 2, 'name', 'text', 100, 'required'),
    ('warehouses', 3, 'address', 'text', 255, 'required'),
    ('warehouses', 4, 'latitude', 'decimal(9,6)', NULL, 'optional'),
    ('warehouses', 5, 'longitude', 'decimal(9,6)', NULL, 'optional'),
    ('warehouses', 6, 'id_geo_zone', 'bigint', NULL, 'required'),
    ('physical_zones', 1, 'physical_zone_id', 'bigint', NULL, 'key'),
    ('physical_zones', 2, 'warehouse_id', 'bigint', NULL, 'required'),
    ('physical_zones', 3, 'designation', 'text', 50, 'required'),
    ('physical_zones', 4, 'capacity_volume', 'decimal(10,2)', NULL, 'required'),
    ('employees', 1, 'employee_id', 'bigint', NULL, 'key'),
    ('employees', 2, 'citizen_card', 'text', 20, 'required'),
    ('employees', 3, 'name', 'text', 100, 'required'),
    ('employees', 4, 'address', 'text', 255, 'optional'),
    ('employees', 5, 'tax_id', 'text', 20, 'required'),
    ('employees', 6, 'monthly_salary', 'decimal(10,2)', NULL, 'optional'),
    ('employees', 7, 'category', 'text', 50, 'required'),
    ('employees', 8, 'birth_date', 'date', NULL, 'required'),
    ('employees', 9, 'warehouse_id', 'bigint', NULL, 'required'),
    ('employees', 10, 'supervisor_id', 'bigint', NULL, 'optional'),
    ('employees', 11, 'id_geo_zone', 'bigint', NULL, 'required'),
    ('customers', 1, 'customer_id', 'bigint', NULL, 'key'),
    ('customers', 2, 'name', 'text', 100, 'required'),
    ('customers', 3, 'address', 'text', 255, 'optional'),
    ('customers', 4, 'zip_code', 'text', 20, 'optional'),
    ('customers', 5, 'mobile', 'text', 20, 'optional'),
    ('customers', 6, 'tax_id', 'text', 20, 'optional'),
    ('customers', 7, 'type_class', 'text', 50, 'optional'),
    ('customers', 8, 'id_geo_zone', 'bigint', NULL, 'required'),
    ('products', 1, 'product_ref', 'bigint', NULL, 'key'),
    ('products', 2, 'name', 'text', 100, 'required'),
    ('products', 3, 'description', 'text', 255, 'optional'),
    ('products', 4, 'purchase_price', 'decimal(10,2)', NULL, 'optional'),
    ('products', 5, 'current_sell_price', 'decimal(10,2)', NULL, 'optional'),
    ('products', 6, 'unit_type', 'text', 20, 'optional'),
    ('price_history', 1, 'history_id', 'bigint', NULL, 'key'),
    ('price_history', 2, 'product_ref', 'bigint', NULL, 'required'),
    ('price_history', 3, 'sell_price', 'decimal(10,2)', NULL, 'required'),
    ('price_history', 4, 'start_date', 'date', NULL, 'required'),
    ('price_history', 5, 'end_date', 'date', NULL, 'optional'),
    ('stock_definitions', 1, 'warehouse_id', 'bigint', NULL, 'key'),
    ('stock_definitions', 2, 'product_ref', 'bigint', NULL, 'key'),
    ('stock_definitions', 3, 'min_stock', 'int', NULL, 'required'),
    ('stock', 1, 'physical_zone_id', 'bigint', NULL, 'key'),
    ('stock', 2, 'product_ref', 'bigint', NULL, 'key'),
    ('stock', 3, 'quantity', 'int', NULL, 'required'),
    ('sales_orders', 1, 'order_id', 'bigint', NULL, 'key'),
    ('sales_orders', 2, 'registration_date', 'date', NULL, 'required'),
    ('sales_orders', 3, 'customer_id', 'bigint', NULL, 'required'),
    ('sales_orders', 4, 'salesperson_id', 'bigint', NULL, 'required'),
    ('sales_orders', 5, 'status', 'text', 20, 'optional'),
    ('sales_order_lines', 1, 'order_id', 'bigint', NULL, 'key'),
    ('sales_order_lines', 2, 'product_ref', 'bigint', NULL, 'key'),
    ('sales_order_lines', 3, 'quantity', 'int', NULL, 'required'),
    ('dispatch_notes', 1, 'dispatch_id', 'bigint', NULL, 'key'),
    ('dispatch_notes', 2, 'creation_date', 'date', NULL, 'optional'),
    ('dispatch_notes', 3, 'creation_time', 'time', NULL, 'optional'),
    ('dispatch_notes', 4, 'resp_employee_id', 'bigint', NULL, 'required'),
    ('dispatch_notes', 5, 'order_id', 'bigint', NULL, 'required'),
    ('dispatch_note_lines', 1, 'dispatch_id', 'bigint', NULL, 'key'),
    ('dispatch_note_lines', 2, 'product_ref', 'bigint', NULL, 'key'),
    ('dispatch_note_lines', 3, 'physical_zone_id', 'bigint', NULL, 'key'),
    ('dispatch_note_lines', 4, 'quantity', 'int', NULL, 'required'),
    ('transports', 1, 'transport_id', 'bigint', NULL, 'key'),
    ('transports', 2, 'carrier_id', 'bigint', NULL, 'required'),
    ('transports', 3, 'dispatch_id', 'bigint', NULL, 'required'),
    ('transports', 4, 'transport_datetime', 'timestamp', NULL, 'required'),
    ('transports', 5, 'hours_used', 'decimal(5,2)', NULL, 'optional')
) AS declared (table_name, place, column_name, kind, max_length, presence)
