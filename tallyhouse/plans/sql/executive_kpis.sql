-- The executive measures, overall and per year.
-- uses: current_sales
WITH totals AS (
    SELECT
        coalesce(year(order_date)::VARCHAR, 'all') AS period,
        sum(net_sales) AS net,
        sum(order_qty)::BIGINT AS quantity,
        nullif(count(DISTINCT order_id), 0) AS total_orders,
        sum(net_sales - estimated_cost) AS profit,
        sum(net_sales) FILTER (estimated_cost IS NOT NULL) AS covered
    FROM current_sales
    GROUP BY ROLLUP (year(order_date))
)
SELECT
    period, net AS net_sales, quantity, total_orders,
    net::DOUBLE / total_orders AS aov,
    net::DOUBLE / quantity AS asp,
    profit AS estimated_gross_profit,
    covered AS cost_covered_sales,
    profit::DOUBLE / nullif(covered, 0) AS estimated_margin,
    covered::DOUBLE / nullif(net, 0) AS cost_coverage
FROM totals
