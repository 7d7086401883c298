-- The orders cancelled in the second half of the year.
-- uses: headers_by_load, checked_by_load
SELECT
    was.order_id,
    was.status AS old_status,
    count(*) FILTER (fact.load_time = now.load_time) AS cancelled_lines,
    count(*) FILTER (fact.load_time = was.load_time AND was.status = 5) AS kpi_lines_removed,
    coalesce(sum(net_sales) FILTER (fact.load_time = was.load_time AND was.status = 5), 0) AS kpi_net_removed
FROM headers_by_load AS was
JOIN headers_by_load AS now ON now.order_id = was.order_id
LEFT JOIN checked_by_load AS fact ON fact.order_id = was.order_id AND reason = ''
WHERE was.load_time = '2024-07-01' AND was.status != 6 AND now.load_time = '2025-01-01' AND now.status = 6
GROUP BY was.order_id, was.status
