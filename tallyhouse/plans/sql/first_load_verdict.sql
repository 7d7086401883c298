-- Whether a first load at the year's end passes both gates.
-- uses: cost_overlap_gate, unresolved_key_gate
SELECT count(*) = 0 AS succeeded
FROM (SELECT load_time FROM cost_overlap_gate UNION ALL SELECT load_time FROM unresolved_key_gate)
WHERE load_time = '2025-01-01'
