-- The hash of each valid series written as CSV.
-- uses: valid_weeks
SELECT
    series_id,
    count(*)::INTEGER AS weeks,
    sha256(
        'WeekStart,NetSales' || chr(10)
        || string_agg(week_start::VARCHAR || printf(',%.6f', abs(net_sales)) || chr(10), '' ORDER BY week_start)
    ) AS data_hash
FROM valid_weeks
GROUP BY series_id
