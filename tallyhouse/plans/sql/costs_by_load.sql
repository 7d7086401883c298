-- The cost intervals as of each load time.
-- uses: load_times
SELECT load_time, product_costs.*
FROM product_costs JOIN load_times ON seen_at <= load_time
QUALIFY row_number() OVER (PARTITION BY load_time, product_id, start_date ORDER BY seen_at DESC) = 1
