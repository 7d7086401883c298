-- Every year and selection beside the year before, and beside December through November.
-- uses: category_months
WITH totals AS (
    SELECT
        y.year, y.all_categories, y.category,
        sum(net) FILTER (year(month_start) = y.year) AS now,
        sum(net) FILTER (year(month_start) = y.year - 1) AS year_ago,
        sum(net) FILTER (month_start BETWEEN make_date(y.year - 1, 12, 1) AND make_date(y.year, 11, 1)) AS month_ago
    FROM (SELECT DISTINCT year(month_start)::INTEGER AS year, all_categories, category FROM category_months) AS y
    JOIN category_months AS m ON m.all_categories = y.all_categories AND m.category IS NOT DISTINCT FROM y.category
    GROUP BY y.year, y.all_categories, y.category
)
SELECT
    year, all_categories, category,
    now AS net_sales,
    year_ago AS sales_previous_year,
    (now - year_ago)::DOUBLE / nullif(year_ago, 0) AS yoy_growth,
    month_ago AS sales_previous_month,
    (now - month_ago)::DOUBLE / nullif(month_ago, 0) AS mom_growth
FROM totals
