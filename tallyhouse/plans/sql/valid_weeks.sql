-- The weeks of the valid series, each with the number of weeks that follow it.
-- uses: series_validation
SELECT series_id, week_start, net_sales, row_count, last_week, ((last_week - week_start) // 7)::INTEGER AS age
FROM weekly_series JOIN series_validation USING (series_id)
WHERE is_valid
