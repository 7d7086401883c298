-- Territory versions, with the member for orders that have none.
WITH states AS (
    SELECT territory_id, seen_at, struct_pack(territory_name, country_region_code, territory_group) AS state
    FROM territories
    WHERE territory_id != -1
    UNION
    SELECT
        -1, TIMESTAMP '1900-01-01',
        {territory_name: 'Unassigned', country_region_code: 'NA', territory_group: 'Unassigned'}
), changes AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY territory_id ORDER BY seen_at)
)
SELECT
    territory_id,
    state.*,
    if(row_number() OVER member = 1, TIMESTAMP '1900-01-01', seen_at) AS valid_from,
    lead(seen_at, 1, TIMESTAMP '9999-12-31') OVER member AS valid_to,
    lead(seen_at) OVER member IS NULL AS is_current,
    if(row_number() OVER member = 1, 'INITIAL_SNAPSHOT', 'OBSERVED_CHANGE') AS history_basis
FROM changes
WINDOW member AS (PARTITION BY territory_id ORDER BY seen_at)
