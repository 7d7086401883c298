-- The features of every week with a year before it.
-- uses: valid_weeks
SELECT
    series_id, week_start, net_sales AS target,
    lag(net_sales, 1) OVER weeks AS lag_1,
    lag(net_sales, 2) OVER weeks AS lag_2,
    lag(net_sales, 4) OVER weeks AS lag_4,
    lag(net_sales, 8) OVER weeks AS lag_8,
    lag(net_sales, 13) OVER weeks AS lag_13,
    lag(net_sales, 52) OVER weeks AS lag_52,
    avg(net_sales) OVER (weeks ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS mean_4,
    avg(net_sales) OVER (weeks ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS mean_8,
    avg(net_sales) OVER (weeks ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING) AS mean_13,
    sin(2 * pi() * week(week_start) / 52.1775) AS week_sin,
    cos(2 * pi() * week(week_start) / 52.1775) AS week_cos,
    month(week_start)::INTEGER AS month
FROM valid_weeks
WINDOW weeks AS (PARTITION BY series_id ORDER BY week_start)
QUALIFY lag_52 IS NOT NULL
