WITH RECURSIVE above AS (
-- include plans/superiors
),
rooted (employee_id, top_id, depth) AS (
    SELECT e.employee_id, e.employee_id, 0
    FROM employees e ANTI JOIN employees boss ON boss.employee_id = e.supervisor_id
    UNION ALL
    SELECT e.employee_id, top_id, depth + 1
    FROM rooted r
    JOIN employees e ON e.supervisor_id = r.employee_id
)
SELECT employee_id,
       CASE WHEN depth IS NOT NULL THEN 'rooted'
            WHEN employee_id IN (SELECT employee_id FROM above WHERE superior_id = employee_id)
                THEN 'in_loop'
            ELSE 'under_loop' END AS chain_state,
       top_id, depth
FROM employees LEFT JOIN rooted USING (employee_id)
