-- Every link of every current row, looked up among the current keys of its parent.
-- uses: details_by_load, headers_by_load, costs_by_load
WITH line AS (SELECT * FROM details_by_load WHERE load_time = 'infinity'),
header AS (SELECT * FROM headers_by_load WHERE load_time = 'infinity'),
cost_row AS (SELECT * FROM costs_by_load WHERE load_time = 'infinity'),
product AS (SELECT DISTINCT ON (product_id) * FROM products ORDER BY seen_at DESC),
subcategory AS (SELECT DISTINCT ON (subcategory_id) * FROM product_subcategories ORDER BY seen_at DESC),
salesperson AS (SELECT DISTINCT ON (salesperson_id) * FROM salespersons ORDER BY seen_at DESC),
account AS (
    SELECT * FROM (SELECT DISTINCT ON (customer_id) * FROM customer_accounts ORDER BY seen_at DESC) WHERE NOT is_deleted
), parent_keys(parent, value) AS (
    SELECT 'order', order_id FROM header
    UNION SELECT 'product', product_id FROM product
    UNION SELECT 'offer', offer_id FROM special_offers
    UNION SELECT 'customer', customer_id FROM account
    UNION SELECT 'salesperson', salesperson_id FROM salesperson
    UNION SELECT 'territory', territory_id FROM territories
    UNION SELECT 'subcategory', subcategory_id FROM subcategory
    UNION SELECT 'category', category_id FROM product_categories
    UNION SELECT 'person', person_id FROM persons
), links(child_table, child_column, parent, value) AS (
    SELECT 'order_details', 'order_id', 'order', order_id FROM line
    UNION ALL SELECT 'order_details', 'product_id', 'product', product_id FROM line
    UNION ALL SELECT 'order_details', 'offer_id', 'offer', offer_id FROM line
    UNION ALL SELECT 'order_headers', 'customer_id', 'customer', customer_id FROM header
    UNION ALL SELECT 'order_headers', 'salesperson_id', 'salesperson', salesperson_id FROM header
    UNION ALL SELECT 'order_headers', 'territory_id', 'territory', territory_id FROM header
    UNION ALL SELECT 'products', 'subcategory_id', 'subcategory', subcategory_id FROM product
    UNION ALL SELECT 'product_subcategories', 'category_id', 'category', category_id FROM subcategory
    UNION ALL SELECT 'product_costs', 'product_id', 'product', product_id FROM cost_row
    UNION ALL SELECT 'customer_accounts', 'territory_id', 'territory', territory_id FROM account
    UNION ALL SELECT 'salespersons', 'salesperson_id', 'person', salesperson_id FROM salesperson
    UNION ALL SELECT 'salespersons', 'territory_id', 'territory', territory_id FROM salesperson
)
SELECT
    child_table, child_column,
    count(*) AS child_rows,
    count(*) - count(links.value) AS null_rows,
    count(links.value) FILTER (parent_keys.value IS NULL) AS orphan_rows,
    count(DISTINCT links.value) FILTER (parent_keys.value IS NULL) AS missing_keys
FROM links LEFT JOIN parent_keys ON parent_keys.parent = links.parent AND parent_keys.value = links.value
GROUP BY ALL
