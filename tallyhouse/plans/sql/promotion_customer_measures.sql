-- The volume measures by offer and customer type.
-- uses: described_sales
SELECT
    offer_id, customer_type, offer_description AS description,
    sum(net_sales) AS net_sales,
    sum(order_qty)::BIGINT AS quantity,
    count(DISTINCT order_id) AS total_orders,
    sum(net_sales)::DOUBLE / total_orders AS aov,
    sum(net_sales)::DOUBLE / quantity AS asp
FROM described_sales
GROUP BY offer_id, customer_type, offer_description
