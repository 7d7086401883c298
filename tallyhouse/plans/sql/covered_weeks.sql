-- The weeks with any day between the first and the last fact; complete ones have seven.
-- uses: current_facts
SELECT date_trunc('week', covered_day)::DATE AS week_start, count(*) = 7 AS is_complete
FROM (SELECT unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY)) AS covered_day FROM current_facts)
GROUP BY week_start
