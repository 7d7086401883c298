-- The volume measures for every subset of the three slicers.
-- uses: described_sales
SELECT
    grouping(year) = 0 AS by_year,
    grouping(category) = 0 AS by_category,
    grouping(territory_name) = 0 AS by_territory,
    year, category, territory_name,
    sum(net_sales) AS net_sales,
    sum(order_qty)::BIGINT AS quantity,
    count(DISTINCT order_id) AS total_orders,
    sum(net_sales)::DOUBLE / total_orders AS aov,
    sum(net_sales)::DOUBLE / quantity AS asp
FROM described_sales
GROUP BY CUBE (year, category, territory_name)
HAVING count(*) > 0
