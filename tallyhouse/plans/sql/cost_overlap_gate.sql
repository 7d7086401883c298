-- The lines in more than one cost interval.
-- uses: staged_by_load
SELECT load_time, line_id, order_id, product_id, order_date, matches
FROM staged_by_load
WHERE isfinite(load_time) AND matches > 1
