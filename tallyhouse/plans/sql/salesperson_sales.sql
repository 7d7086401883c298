-- Net sales by salesperson name.
-- uses: described_sales
SELECT salesperson_name, sum(net_sales) AS net_sales FROM described_sales GROUP BY ALL
