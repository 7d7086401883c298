-- The facts of mid-year whose lines are gone or invalid at the year's end.
-- uses: checked_by_load, details_by_load
SELECT * FROM (
    SELECT line_id, order_id, date_key, net_sales, CASE
        WHEN line_id NOT IN (SELECT line_id FROM details_by_load WHERE load_time = '2025-01-01') THEN 'SOURCE_DELETED'
        WHEN line_id IN (SELECT line_id FROM checked_by_load WHERE load_time = '2025-01-01' AND reason != '')
            THEN 'QUARANTINED'
    END AS cause
    FROM checked_by_load
    WHERE load_time = '2024-07-01' AND reason = ''
)
WHERE cause IS NOT NULL
