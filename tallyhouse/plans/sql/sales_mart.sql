-- The shipped facts with their periods and profit.
-- uses: current_sales
SELECT
    line_id, order_id, product_id, order_day, week_start, strftime(order_day, '%Y-%m') AS year_month, order_qty,
    net_sales, estimated_cost, (net_sales - estimated_cost)::DECIMAL(19, 6) AS estimated_gross_profit
FROM current_sales
