-- The current lines that have a header, with their costs.
-- uses: staged_by_load
SELECT
    line_id, order_id, order_date, customer_id, salesperson_id, territory_id, product_id, offer_id, status, is_online,
    order_qty, unit_price, discount, net_sales, unit_cost, cost_basis, source_modified
FROM staged_by_load
WHERE load_time = 'infinity'
