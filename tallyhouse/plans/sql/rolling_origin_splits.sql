-- The origins that lie 40, 32, 24, 16 and 8 weeks before a series' end.
-- uses: valid_weeks
SELECT
    series_id,
    6 - age // 8 AS fold,
    if(age = 8, 'holdout', 'validation') AS evaluation_set,
    (row_count - age)::INTEGER AS train_weeks,
    week_start AS origin_date,
    week_start + 7 AS first_target,
    week_start + 56 AS last_target
FROM valid_weeks
WHERE row_count >= 144 AND age IN (40, 32, 24, 16, 8)
