-- The current lines that have a header and break a rule.
-- uses: checked_by_load
SELECT line_id, order_id, seen_at, reason FROM checked_by_load WHERE load_time = 'infinity' AND reason != ''
