-- One row per checked unit and rule, counted per table and rule.
-- uses: described_lines
WITH versions(table_name, member, valid_from, valid_to, is_current) AS (
    SELECT 'dim_product_history', product_id, valid_from, valid_to, is_current FROM dim_product_history
    UNION ALL
    SELECT 'dim_customer_history', customer_id, valid_from, valid_to, is_current FROM dim_customer_history
    UNION ALL
    SELECT 'dim_salesperson_history', salesperson_id, valid_from, valid_to, is_current FROM dim_salesperson_history
    UNION ALL
    SELECT 'dim_territory_history', territory_id, valid_from, valid_to, is_current FROM dim_territory_history
), lines AS (
    SELECT 'stage_sales_lines' AS table_name, * FROM described_lines
    UNION ALL
    SELECT 'fact_sales', * FROM described_lines WHERE reason = ''
), units(table_name, rule, holds) AS (
    SELECT table_name, 'validity', valid_to > valid_from FROM versions
    UNION ALL SELECT table_name, 'one_current', count_if(is_current) = 1 FROM versions GROUP BY table_name, member
    UNION ALL SELECT table_name, 'primary_key', count(*) = 1 FROM lines GROUP BY table_name, line_id
    UNION ALL SELECT table_name, 'amounts', order_qty > 0 AND unit_price >= 0 AND discount BETWEEN 0 AND 1 FROM lines
    UNION ALL SELECT table_name, 'product_key', product_valid_from IS NOT NULL FROM lines
    UNION ALL SELECT table_name, 'customer_key', customer_valid_from IS NOT NULL FROM lines
    UNION ALL SELECT table_name, 'salesperson_key', salesperson_valid_from IS NOT NULL FROM lines
    UNION ALL SELECT table_name, 'territory_key', territory_valid_from IS NOT NULL FROM lines
    UNION ALL SELECT table_name, 'promotion_key', offer_found FROM lines
)
SELECT table_name, rule, count(*) AS checked, count(*) FILTER (holds IS NOT TRUE) AS violations
FROM units
GROUP BY ALL
