-- Stays in the quarantine: a batch in which a line is valid or gone ends one, and later rejections begin another.
-- uses: half_yearly_batches, checked_by_load, details_by_load
WITH verdicts AS (
    SELECT line_id, batch_id, reason, CASE
        WHEN details_by_load.order_id IS NULL THEN 'DELETED'
        WHEN reason = '' THEN 'REPAIRED'
    END AS way_out
    FROM (SELECT DISTINCT line_id, unnest([1, 2, 3]) AS batch_id FROM order_details)
    JOIN half_yearly_batches USING (batch_id)
    LEFT JOIN details_by_load USING (load_time, line_id)
    LEFT JOIN checked_by_load USING (load_time, line_id)
), stays AS (
    SELECT *, count(way_out) OVER (PARTITION BY line_id ORDER BY batch_id DESC) AS stay FROM verdicts
)
SELECT
    line_id,
    (min(batch_id) FILTER (reason != ''))::BIGINT AS first_batch_id,
    (max(batch_id) FILTER (reason != ''))::BIGINT AS last_batch_id,
    arg_max(reason, batch_id) FILTER (reason != '') AS reason,
    coalesce(max(way_out), 'OPEN') AS outcome
FROM stays
GROUP BY line_id, stay
HAVING first_batch_id IS NOT NULL
