-- Net sales per week, for each category and for all together.
-- uses: described_sales
SELECT week_start, grouping(category) = 1 AS all_categories, category, sum(net_sales) AS net_sales
FROM (SELECT *, date_trunc('week', order_date)::DATE AS week_start FROM described_sales)
GROUP BY week_start, ROLLUP (category)
