-- The current products with their subcategory and category.
SELECT
    product_id, product_name, product_number,
    coalesce(category_name, 'Unclassified') AS category,
    coalesce(subcategory_name, 'Unclassified') AS subcategory,
    color, size
FROM (SELECT DISTINCT ON (product_id) * FROM products ORDER BY seen_at DESC)
LEFT JOIN (SELECT DISTINCT ON (subcategory_id) * FROM product_subcategories ORDER BY seen_at DESC)
    USING (subcategory_id)
LEFT JOIN (SELECT DISTINCT ON (category_id) * FROM product_categories ORDER BY seen_at DESC) USING (category_id)
