-- The lines that a first load at the year's end publishes: all staged ones, or none if a gate stops it.
-- uses: staged_by_load, first_load_verdict
SELECT * FROM staged_by_load WHERE load_time = '2025-01-01' AND (SELECT succeeded FROM first_load_verdict)
