SELECT warehouse_id FROM employees GROUP BY ALL ORDER BY count(*) DESC, warehouse_id LIMIT 1
