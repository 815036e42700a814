SELECT resp_employee_id, count(*) AS note_count, count(creation_date) AS dated_notes
FROM dispatch_notes
GROUP BY resp_employee_id
