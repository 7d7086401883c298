-- The current staged lines with the dimension versions of their order dates and their offers.
-- uses: staged_by_load, current_offers
-- uses: dim_product_history, dim_customer_history, dim_salesperson_history, dim_territory_history
SELECT
    line.*,
    product_name, category, subcategory, customer_type, salesperson_name,
    territory_name, country_region_code, territory_group,
    description AS offer_description,
    p.valid_from AS product_valid_from,
    c.valid_from AS customer_valid_from,
    s.valid_from AS salesperson_valid_from,
    t.valid_from AS territory_valid_from,
    o.offer_id IS NOT NULL AS offer_found
FROM (SELECT * FROM staged_by_load WHERE load_time = 'infinity') AS line
LEFT JOIN dim_product_history AS p
    ON p.product_id = line.product_id AND p.valid_from <= order_date AND order_date < p.valid_to
LEFT JOIN dim_customer_history AS c
    ON c.customer_id = line.customer_id AND c.valid_from <= order_date AND order_date < c.valid_to
LEFT JOIN dim_salesperson_history AS s
    ON s.salesperson_id = line.salesperson_id AND s.valid_from <= order_date AND order_date < s.valid_to
LEFT JOIN dim_territory_history AS t
    ON t.territory_id = line.territory_id AND t.valid_from <= order_date AND order_date < t.valid_to
LEFT JOIN current_offers AS o ON o.offer_id = line.offer_id
