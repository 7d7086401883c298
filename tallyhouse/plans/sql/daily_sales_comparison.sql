-- Every day beside the days one year and one month earlier.
-- uses: current_sales
WITH totals AS (
    SELECT order_day AS period, sum(net_sales) AS net FROM current_sales GROUP BY ALL
), periods AS (
    SELECT unnest(generate_series(min(period), max(period), INTERVAL 1 DAY))::DATE AS period FROM totals
)
SELECT
    periods.period AS order_day,
    now.net AS net_sales,
    year_ago.net AS sales_previous_year,
    (coalesce(now.net, 0) - year_ago.net)::DOUBLE / nullif(year_ago.net, 0) AS yoy_growth,
    month_ago.net AS sales_previous_month,
    (coalesce(now.net, 0) - month_ago.net)::DOUBLE / nullif(month_ago.net, 0) AS mom_growth
FROM periods
LEFT JOIN totals AS now ON now.period = periods.period
LEFT JOIN totals AS year_ago ON year_ago.period = periods.period - INTERVAL 12 MONTH
LEFT JOIN totals AS month_ago ON month_ago.period = periods.period - INTERVAL 1 MONTH
