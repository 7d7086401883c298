-- The cards after a first load; a later load that fails changes none of them.
-- uses: first_load, first_load_verdict
SELECT
    (sum(net_sales - estimated_cost) FILTER (reason = '' AND status = 5))::DOUBLE / nullif(
        sum(net_sales) FILTER (reason = '' AND status = 5 AND estimated_cost IS NOT NULL), 0
    ) AS estimated_margin,
    nullif(count(*) FILTER (reason != ''), 0) AS rejected_lines,
    (SELECT TIMESTAMP '2025-01-01' FROM first_load_verdict WHERE succeeded) AS last_successful_load
FROM first_load
