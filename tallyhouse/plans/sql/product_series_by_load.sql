-- As of each load time, every complete week of every product that has shipped.
-- uses: checked_by_load
WITH facts AS (
    SELECT *, date_trunc('week', order_date)::DATE AS week_start FROM checked_by_load WHERE reason = ''
), days AS (
    SELECT load_time, unnest(generate_series(min(order_date)::DATE, max(order_date)::DATE, INTERVAL 1 DAY)) AS d
    FROM facts
    GROUP BY load_time
), weeks AS (
    SELECT load_time, date_trunc('week', d)::DATE AS week_start FROM days GROUP BY ALL HAVING count(*) = 7
)
SELECT
    load_time, product_id, week_start,
    coalesce(sum(net_sales), 0) AS net_sales,
    coalesce(sum(order_qty), 0)::BIGINT AS quantity
FROM weeks
JOIN (SELECT DISTINCT load_time, product_id FROM facts WHERE status = 5) USING (load_time)
LEFT JOIN (SELECT * FROM facts WHERE status = 5) USING (load_time, product_id, week_start)
GROUP BY ALL
