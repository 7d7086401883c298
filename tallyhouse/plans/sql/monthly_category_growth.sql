-- Every month between a selection's first and last sale beside the months one year and one month earlier.
-- uses: category_months
WITH months AS (
    SELECT all_categories, category,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM category_months
    GROUP BY all_categories, category
), totals AS (
    SELECT
        this.month_start, this.all_categories, this.category,
        sum(other.net) FILTER (other.month_start = this.month_start) AS now,
        sum(other.net) FILTER (other.month_start = this.month_start - INTERVAL 1 YEAR) AS year_ago,
        sum(other.net) FILTER (other.month_start = this.month_start - INTERVAL 1 MONTH) AS month_ago
    FROM months AS this
    JOIN category_months AS other
        ON other.all_categories = this.all_categories AND other.category IS NOT DISTINCT FROM this.category
    GROUP BY this.month_start, this.all_categories, this.category
)
SELECT
    strftime(month_start, '%Y-%m') AS year_month, all_categories, category,
    now AS net_sales,
    year_ago AS sales_previous_year,
    (coalesce(now, 0) - year_ago)::DOUBLE / nullif(year_ago, 0) AS yoy_growth,
    month_ago AS sales_previous_month,
    (coalesce(now, 0) - month_ago)::DOUBLE / nullif(month_ago, 0) AS mom_growth
FROM totals
