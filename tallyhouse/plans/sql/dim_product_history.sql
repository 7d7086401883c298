-- Product versions: each product is looked at whenever it, any subcategory or any category was seen.
WITH moments AS (
    SELECT product_id, seen_at FROM products
    UNION
    SELECT product_id, parent.seen_at
    FROM products
    JOIN (SELECT seen_at FROM product_subcategories UNION SELECT seen_at FROM product_categories) AS parent
        ON parent.seen_at >= products.seen_at
), states AS (
    SELECT m.product_id, m.seen_at, struct_pack(
        product_name, product_number,
        category := coalesce(category_name, 'Unclassified'),
        subcategory := coalesce(subcategory_name, 'Unclassified'),
        color, size
    ) AS state
    FROM moments AS m
    ASOF JOIN products AS p ON p.product_id = m.product_id AND p.seen_at <= m.seen_at
    ASOF LEFT JOIN product_subcategories AS s ON s.subcategory_id = p.subcategory_id AND s.seen_at <= m.seen_at
    ASOF LEFT JOIN product_categories AS c ON c.category_id = s.category_id AND c.seen_at <= m.seen_at
), changes AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_id ORDER BY seen_at)
)
SELECT
    product_id,
    state.*,
    if(row_number() OVER member = 1, TIMESTAMP '1900-01-01', seen_at) AS valid_from,
    lead(seen_at, 1, TIMESTAMP '9999-12-31') OVER member AS valid_to,
    lead(seen_at) OVER member IS NULL AS is_current,
    if(row_number() OVER member = 1, 'INITIAL_SNAPSHOT', 'OBSERVED_CHANGE') AS history_basis
FROM changes
WINDOW member AS (PARTITION BY product_id ORDER BY seen_at)
