-- The valid lines of the current source.
-- uses: staged_by_load
SELECT *, order_date::DATE AS order_day, date_trunc('week', order_date)::DATE AS week_start
FROM staged_by_load
WHERE load_time = 'infinity' AND reason = ''
