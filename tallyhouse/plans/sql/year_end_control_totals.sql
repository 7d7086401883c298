-- What the source says at the year's end about its lines and what has shipped.
-- uses: details_by_load, checked_by_load
SELECT
    (SELECT count(*) FROM details_by_load WHERE load_time = '2025-01-01') AS source_lines,
    count(*) AS source_shipped_lines,
    coalesce(sum(net_sales), 0) AS source_shipped_net
FROM checked_by_load
WHERE load_time = '2025-01-01' AND status = 5 AND order_qty > 0 AND unit_price >= 0 AND discount BETWEEN 0 AND 1
