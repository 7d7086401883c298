-- What becomes of the images of each source table.
WITH images(table_name, id, start_date, seen_at, is_deleted) AS (
    SELECT 'product_costs', product_id, start_date, seen_at, false FROM product_costs
    UNION ALL SELECT 'order_details', line_id, NULL, seen_at, is_deleted FROM order_details
    UNION ALL SELECT 'order_headers', order_id, NULL, seen_at, false FROM order_headers
    UNION ALL SELECT 'products', product_id, NULL, seen_at, false FROM products
    UNION ALL SELECT 'product_subcategories', subcategory_id, NULL, seen_at, false FROM product_subcategories
    UNION ALL SELECT 'product_categories', category_id, NULL, seen_at, false FROM product_categories
    UNION ALL SELECT 'customer_accounts', customer_id, NULL, seen_at, is_deleted FROM customer_accounts
    UNION ALL SELECT 'salespersons', salesperson_id, NULL, seen_at, false FROM salespersons
    UNION ALL SELECT 'persons', person_id, NULL, seen_at, false FROM persons
    UNION ALL SELECT 'territories', territory_id, NULL, seen_at, false FROM territories
    UNION ALL SELECT 'special_offers', offer_id, NULL, seen_at, false FROM special_offers
), fates AS (
    SELECT table_name, CASE
        WHEN row_number() OVER (PARTITION BY table_name, id, start_date, seen_at) > 1 THEN 'repeated'
        WHEN seen_at < max(seen_at) OVER (PARTITION BY table_name, id, start_date) THEN 'superseded'
        WHEN is_deleted THEN 'deleted'
        ELSE 'written'
    END AS fate
    FROM images
    WHERE seen_at <= '2025-01-01'
)
SELECT
    table_name,
    count(*) AS rows_read,
    count(*) FILTER (fate = 'repeated') AS repeated_rows,
    count(*) FILTER (fate = 'superseded') AS superseded_rows,
    count(*) FILTER (fate = 'deleted') AS deleted_rows,
    count(*) FILTER (fate = 'written') AS rows_written
FROM fates
GROUP BY ALL
