SELECT row_id, table_name, column_name, x, lower(rtrim(typed_value, ' ')) AS folded,
       column_name = 'citizen_card'
           AND lower(rtrim(typed_value, ' ')) IN (SELECT lower(rtrim(citizen_card, ' '))
               FROM employees)
           AS is_stored
FROM cells
WHERE table_name || '.' || column_name
      IN ('carriers.name', 'carriers.nif', 'employees.citizen_card')
  AND typed_value IS NOT NULL
