-- Net sales by territory name.
-- uses: described_sales
SELECT territory_name, sum(net_sales) AS net_sales FROM described_sales GROUP BY ALL
