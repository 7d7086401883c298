-- The versions that each fact resolves to.
-- uses: described_lines
SELECT
    line_id, order_date, product_valid_from, customer_valid_from, salesperson_valid_from, territory_valid_from,
    offer_found
FROM described_lines
WHERE reason = ''
