-- The valid lines with a member that had not been seen by the load time.
-- uses: checked_by_load
WITH flagged AS (
    SELECT
        load_time, line_id, order_id,
        product_id NOT IN (SELECT product_id FROM products AS m WHERE m.seen_at <= load_time) AS missing_product,
        customer_id NOT IN (
            SELECT customer_id FROM customer_accounts AS m WHERE m.seen_at <= load_time AND NOT is_deleted
        ) AS missing_customer,
        salesperson_id != -1 AND (
            salesperson_id NOT IN (SELECT salesperson_id FROM salespersons AS m WHERE m.seen_at <= load_time)
            OR salesperson_id NOT IN (SELECT person_id FROM persons AS m WHERE m.seen_at <= load_time)
        ) AS missing_salesperson,
        territory_id != -1 AND territory_id NOT IN (
            SELECT territory_id FROM territories AS m WHERE m.seen_at <= load_time
        ) AS missing_territory,
        offer_id NOT IN (SELECT offer_id FROM special_offers AS m WHERE m.seen_at <= load_time) AS missing_offer
    FROM checked_by_load
    WHERE isfinite(load_time) AND reason = ''
)
SELECT *
FROM flagged
WHERE missing_product OR missing_customer OR missing_salesperson OR missing_territory OR missing_offer
