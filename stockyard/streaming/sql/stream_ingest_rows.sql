-- include quality/typed_cells
SELECT received_at::DATE AS received_date, table_name,
       count(*) - count(fault) AS staged_rows, count(fault) AS quarantined_rows
FROM judged
GROUP BY received_date, table_name
