-- The totals of the weeks in which anything shipped.
-- uses: weekly_sales_mart
SELECT week_start, net_sales, quantity, orders FROM weekly_sales_mart WHERE orders > 0
