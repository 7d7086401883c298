-- The profile after a first load.
-- uses: first_load, headers_by_load, checked_by_load
WITH headers AS (
    SELECT * FROM headers_by_load WHERE load_time = '2025-01-01'
), covered AS (
    SELECT date_trunc('week', d)::DATE AS week_start, if(count(*) = 7, 'complete', 'incomplete') AS item
    FROM (
        SELECT unnest(generate_series(min(order_date)::DATE, max(order_date)::DATE, INTERVAL 1 DAY)) AS d
        FROM first_load
        WHERE reason = ''
    )
    GROUP BY week_start
), sections AS (
    SELECT
        'source' AS section, count(*) AS orders, min(order_date)::DATE AS first_date, max(order_date)::DATE AS last_date
    FROM headers
    UNION ALL BY NAME
    SELECT 'order_status' AS section, status::VARCHAR AS item, count(*) AS orders FROM headers GROUP BY status
    UNION ALL BY NAME
    SELECT
        'source_shipped_valid' AS section, count(*) AS lines, count(DISTINCT order_id) AS orders,
        sum(net_sales) AS net_sales
    FROM checked_by_load
    WHERE load_time = '2025-01-01' AND status = 5 AND order_qty > 0 AND unit_price >= 0 AND discount BETWEEN 0 AND 1
    UNION ALL BY NAME
    SELECT 'quarantine' AS section, reason AS item, count(*) AS lines FROM first_load WHERE reason != '' GROUP BY reason
    UNION ALL BY NAME
    SELECT
        'warehouse' AS section, count(*) AS lines, count(DISTINCT order_id) AS orders, sum(net_sales) AS net_sales,
        count(*) - count(estimated_cost) AS missing_cost_lines
    FROM first_load
    WHERE reason = '' AND status = 5
    UNION ALL BY NAME
    SELECT 'weekly' AS section, item, count(*) AS weeks, min(week_start) AS first_date, max(week_start) AS last_date
    FROM covered
    GROUP BY item
    UNION ALL BY NAME
    SELECT 'batches' AS section, '1' AS item, count(*) AS lines FROM first_load
)
SELECT
    section, coalesce(item, 'all') AS item, orders, lines, net_sales, missing_cost_lines, weeks, first_date, last_date
FROM sections
