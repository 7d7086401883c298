-- The faults of every weekly series.
SELECT
    series_id,
    count(*) AS row_count,
    min(week_start) AS first_week,
    max(week_start) AS last_week,
    if(min(step) = 0, 'DUPLICATE_WEEK;', '')
        || if(max(isodow(week_start)) > 1, 'NOT_MONDAY;', '')
        || if(max(step) > 7, 'GAP;', '')
        || if(count(*) FILTER (isfinite(net_sales)) < count(*), 'NOT_FINITE;', '')
        || if(bool_or(net_sales < 0), 'NEGATIVE;', '') AS reason,
    reason = '' AS is_valid
FROM (
    SELECT *, week_start - lag(week_start) OVER (PARTITION BY series_id ORDER BY week_start) AS step FROM weekly_series
)
GROUP BY series_id
