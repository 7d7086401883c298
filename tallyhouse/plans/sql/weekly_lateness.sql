-- Per week, the line changes and how far their stamps lag behind their sighting.
SELECT
    date_trunc('week', seen_at)::DATE AS week_start,
    count(*) AS changes,
    count(*) FILTER (modified_date < seen_at - INTERVAL '2 days 5 minutes') AS missed_changes,
    count(*) FILTER (modified_date > seen_at) AS early_changes,
    floor(max(epoch_us(seen_at) - epoch_us(modified_date)) * 0.000001)::BIGINT AS max_lag_seconds
FROM (SELECT DISTINCT line_id, seen_at, modified_date FROM order_details WHERE NOT is_deleted)
GROUP BY week_start
