-- The mean of a series' last four weeks at each of eight horizons.
-- uses: valid_weeks
SELECT series_id, horizon, last_week + 7 * horizon AS week_start, predicted
FROM (
    SELECT series_id, last_week, avg(net_sales) AS predicted, unnest(generate_series(1, 8))::INTEGER AS horizon
    FROM valid_weeks
    WHERE age < 4
    GROUP BY series_id, last_week
)
