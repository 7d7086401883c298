-- Salesperson versions, from the time that both the salesperson and the person are known.
WITH moments AS (
    SELECT salesperson_id, seen_at FROM salespersons UNION SELECT person_id, seen_at FROM persons
), states AS (
    SELECT
        m.salesperson_id, m.seen_at,
        struct_pack(salesperson_name := concat(first_name, ' ', last_name), territory_id) AS state
    FROM moments AS m
    ASOF JOIN salespersons AS s ON s.salesperson_id = m.salesperson_id AND s.seen_at <= m.seen_at
    ASOF JOIN persons AS p ON p.person_id = m.salesperson_id AND p.seen_at <= m.seen_at
    WHERE m.salesperson_id != -1
    UNION ALL
    SELECT -1, TIMESTAMP '1900-01-01', {salesperson_name: 'Online / unassigned', territory_id: NULL}
), changes AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY salesperson_id ORDER BY seen_at)
)
SELECT
    salesperson_id,
    state.*,
    if(row_number() OVER member = 1, TIMESTAMP '1900-01-01', seen_at) AS valid_from,
    lead(seen_at, 1, TIMESTAMP '9999-12-31') OVER member AS valid_to,
    lead(seen_at) OVER member IS NULL AS is_current,
    if(row_number() OVER member = 1, 'INITIAL_SNAPSHOT', 'OBSERVED_CHANGE') AS history_basis
FROM changes
WINDOW member AS (PARTITION BY salesperson_id ORDER BY seen_at)
