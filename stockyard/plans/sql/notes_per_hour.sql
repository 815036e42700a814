SELECT hour(creation_time::TIME)::INT AS "hour", count(*) AS note_count
FROM dispatch_notes
GROUP BY ALL
