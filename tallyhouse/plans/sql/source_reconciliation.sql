-- The source's control totals beside those of the facts and the KPI mart.
-- uses: details_by_load, checked_by_load
WITH lines AS (
    SELECT *, status = 5 AND order_qty > 0 AND unit_price >= 0 AND discount BETWEEN 0 AND 1 AS looks_shipped
    FROM (SELECT load_time, line_id FROM details_by_load WHERE load_time = 'infinity')
    LEFT JOIN checked_by_load USING (load_time, line_id)
)
SELECT
    count(*) AS source_lines,
    count(*) FILTER (reason = '') AS fact_lines,
    count(*) FILTER (reason != '') AS quarantined_lines,
    source_lines = fact_lines + quarantined_lines AS lines_match,
    count(*) FILTER (looks_shipped) AS source_shipped_lines,
    coalesce(sum(net_sales) FILTER (looks_shipped), 0) AS source_shipped_net,
    count(*) FILTER (reason = '' AND status = 5) AS mart_lines,
    coalesce(sum(net_sales) FILTER (reason = '' AND status = 5), 0) AS mart_net,
    source_shipped_lines = mart_lines AND source_shipped_net = mart_net AS shipped_match
FROM lines
