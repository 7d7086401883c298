-- The orders with a header, line or cost stamped from two days before the previous load through this one.
-- uses: headers_by_load, details_by_load, costs_by_load
WITH stamps AS (
    SELECT load_time, order_id, 'header' AS origin, modified_date FROM headers_by_load
    UNION ALL
    SELECT load_time, order_id, 'detail', modified_date FROM details_by_load
    UNION ALL
    SELECT load_time, order_id, 'cost', costs_by_load.modified_date
    FROM details_by_load JOIN costs_by_load USING (load_time, product_id)
)
SELECT
    order_id,
    bool_or(origin = 'header') AS by_header,
    bool_or(origin = 'detail') AS by_detail,
    bool_or(origin = 'cost') AS by_cost
FROM stamps
WHERE load_time = '2025-01-01' AND modified_date BETWEEN '2024-06-29' AND load_time
GROUP BY ALL
