WITH chosen AS (
-- include plans/big_seller_ids
)
SELECT employee_id AS EmployeeNumber, name AS EmployeeName, designation AS ZoneName
FROM chosen JOIN employees USING (employee_id) JOIN geographic_zones USING (id_geo_zone)
