-- Shipped sales in every covered week.
-- uses: covered_weeks, current_sales
SELECT
    week_start,
    week_start + 6 AS week_end,
    coalesce(sum(net_sales), 0) AS net_sales,
    coalesce(sum(order_qty), 0)::BIGINT AS quantity,
    count(DISTINCT order_id) AS orders,
    is_complete
FROM covered_weeks LEFT JOIN current_sales USING (week_start)
GROUP BY week_start, is_complete
