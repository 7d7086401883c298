-- Net sales by month of the year and year.
-- uses: category_months
SELECT
    month(month_start)::INTEGER AS month, monthname(month_start) AS month_name, year(month_start)::INTEGER AS year,
    all_categories, category, net AS net_sales
FROM category_months
