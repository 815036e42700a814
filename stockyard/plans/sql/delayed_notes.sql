WITH delays AS (
-- include plans/note_delays
)
SELECT * FROM delays WHERE delay_days > 10
