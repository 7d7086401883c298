-- The order headers as of each load time.
-- uses: load_times
SELECT load_time, order_headers.*
FROM order_headers JOIN load_times ON seen_at <= load_time
QUALIFY row_number() OVER (PARTITION BY load_time, order_id ORDER BY seen_at DESC) = 1
