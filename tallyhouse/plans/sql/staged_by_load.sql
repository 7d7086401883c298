-- The checked lines with their costs, as of each load time.
-- uses: checked_by_load, line_costs_by_load
SELECT
    *,
    (order_qty * unit_cost)::DECIMAL(19, 6) AS estimated_cost,
    if(unit_cost IS NULL, 'MISSING', 'HISTORICAL_STANDARD_COST') AS cost_basis
FROM checked_by_load LEFT JOIN line_costs_by_load USING (load_time, line_id)
