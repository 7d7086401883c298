-- The shipped facts.
-- uses: current_facts
SELECT * FROM current_facts WHERE status = 5
