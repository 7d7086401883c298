-- The shipped facts with their dimension attributes.
-- uses: described_lines
SELECT *, year(order_date)::INTEGER AS year, strftime(order_date, '%Y-%m') AS year_month
FROM described_lines
WHERE reason = '' AND status = 5
