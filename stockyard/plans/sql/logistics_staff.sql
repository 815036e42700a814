SELECT employee_id, name, category
FROM employees
WHERE lower(rtrim(category, ' ')) IN ('fiel de armazem', 'motorista')
