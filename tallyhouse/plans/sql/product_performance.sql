-- Net sales, quantity and margin by category and product name.
-- uses: described_sales
SELECT
    category, product_name,
    sum(net_sales) AS net_sales,
    sum(order_qty)::BIGINT AS quantity,
    sum(net_sales - estimated_cost)::DOUBLE
        / nullif(sum(net_sales) FILTER (estimated_cost IS NOT NULL), 0) AS estimated_margin
FROM described_sales
GROUP BY category, product_name
