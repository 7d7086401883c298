-- The first eight weeks of a series' last year, moved a year ahead.
-- uses: valid_weeks
SELECT series_id, 52 - age AS horizon, week_start + 364 AS week_start, net_sales AS predicted
FROM valid_weeks
WHERE row_count >= 52 AND age BETWEEN 44 AND 51
