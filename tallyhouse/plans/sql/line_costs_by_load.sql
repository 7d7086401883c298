-- For the lines that fall into any cost interval: the cost of the latest one, and how many there are.
-- uses: checked_by_load, costs_by_load
SELECT load_time, line_id, arg_max(standard_cost, start_date) AS unit_cost, count(*) AS matches
FROM checked_by_load JOIN costs_by_load USING (load_time, product_id)
WHERE start_date <= order_date AND coalesce(end_date::DATE >= order_date::DATE, true)
GROUP BY ALL
