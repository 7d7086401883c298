-- Net sales per month, for each category and for all together.
-- uses: described_sales
SELECT month_start, grouping(category) = 1 AS all_categories, category, sum(net_sales) AS net
FROM (SELECT *, date_trunc('month', order_date)::DATE AS month_start FROM described_sales)
GROUP BY month_start, ROLLUP (category)
