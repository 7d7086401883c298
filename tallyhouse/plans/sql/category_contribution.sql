-- Net sales by category, overall and per year.
-- uses: described_sales
SELECT coalesce(year::VARCHAR, 'all') AS period, category, sum(net_sales) AS net_sales
FROM described_sales
GROUP BY category, ROLLUP (year)
