-- The lines that differ between mid-year and the year's end, and those that are gone.
-- uses: details_by_load
WITH landed AS (
    SELECT * EXCLUDE (load_time, is_deleted, seen_at) FROM details_by_load WHERE load_time = '2024-07-01'
), live AS (
    SELECT * EXCLUDE (load_time, is_deleted, seen_at) FROM details_by_load WHERE load_time = '2025-01-01'
)
SELECT *, TIMESTAMP '2025-01-01' AS seen_at
FROM (
    SELECT *, false AS is_deleted FROM (SELECT * FROM live EXCEPT SELECT * FROM landed)
    UNION ALL
    SELECT *, true FROM landed WHERE line_id NOT IN (SELECT line_id FROM live)
)
