-- The fact rows of the current valid lines.
-- uses: current_facts
SELECT
    line_id, order_id, order_date, date_key, customer_id, salesperson_id, territory_id, product_id, offer_id, status,
    is_online, order_qty, unit_price, discount,
    (order_qty * unit_price)::DECIMAL(19, 6) AS gross_sales,
    round(order_qty * unit_price * discount, 6)::DECIMAL(19, 6) AS discount_amount,
    net_sales, estimated_cost, cost_basis, source_modified
FROM current_facts
