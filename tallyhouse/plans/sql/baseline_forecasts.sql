-- Both baselines of the series that have a year of weeks.
-- uses: seasonal_naive_forecast, moving_average_forecast
SELECT
    series_id, horizon, week_start - 7 * horizon AS origin_date, week_start,
    naive.predicted AS seasonal_naive, average.predicted AS moving_average_4
FROM seasonal_naive_forecast AS naive JOIN moving_average_forecast AS average USING (series_id, horizon, week_start)
