-- The product series of mid-year compared, week by week, with the current ones.
-- uses: product_series_by_load, product_weekly_series
WITH weeks AS (
    SELECT product_id, week_start, trained.net_sales AS was, present.net_sales AS now
    FROM (SELECT * FROM product_series_by_load WHERE load_time = '2024-07-01') AS trained
    FULL JOIN product_weekly_series AS present USING (product_id, week_start)
)
SELECT
    product_id,
    count(was)::INTEGER AS trained_weeks,
    (count(was) FILTER (was IS DISTINCT FROM now))::INTEGER AS changed_weeks,
    min(week_start) FILTER (was IS NOT NULL AND was IS DISTINCT FROM now) AS first_changed_week,
    (count(*) - count(was))::INTEGER AS new_weeks,
    CASE
        WHEN trained_weeks = 0 THEN 'NO_MODEL'
        WHEN changed_weeks > 0 OR min(week_start) < min(week_start) FILTER (was IS NOT NULL) THEN 'RETRAIN'
        ELSE 'SCORE'
    END AS decision
FROM weeks
GROUP BY product_id
