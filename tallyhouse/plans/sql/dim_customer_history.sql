-- Customer versions from all undeleted images.
WITH states AS (
    SELECT DISTINCT
        customer_id, seen_at,
        struct_pack(customer_type := if(store_id IS NULL, 'Individual', 'Store'), territory_id) AS state
    FROM customer_accounts
    WHERE NOT is_deleted
), changes AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY seen_at)
)
SELECT
    customer_id,
    state.*,
    if(row_number() OVER member = 1, TIMESTAMP '1900-01-01', seen_at) AS valid_from,
    lead(seen_at, 1, TIMESTAMP '9999-12-31') OVER member AS valid_to,
    lead(seen_at) OVER member IS NULL AS is_current,
    if(row_number() OVER member = 1, 'INITIAL_SNAPSHOT', 'OBSERVED_CHANGE') AS history_basis
FROM changes
WINDOW member AS (PARTITION BY customer_id ORDER BY seen_at)
