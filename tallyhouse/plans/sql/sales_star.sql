-- The shipped facts with the attributes of their order dates.
-- uses: described_sales
SELECT
    line_id, order_id, order_date, year_month, product_name, category, subcategory, customer_type, salesperson_name,
    territory_name, country_region_code, territory_group, offer_description, order_qty, net_sales
FROM described_sales
