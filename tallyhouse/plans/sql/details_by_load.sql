-- The order lines as of each load time.
-- uses: load_times
SELECT load_time, order_details.*
FROM order_details JOIN load_times ON seen_at <= load_time
QUALIFY row_number() OVER (PARTITION BY load_time, line_id ORDER BY seen_at DESC) = 1 AND NOT is_deleted
