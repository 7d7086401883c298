-- Every day from the first order with lines until 730 days after the last.
-- uses: checked_by_load
WITH days AS (
    SELECT unnest(generate_series(min(order_date)::DATE, max(order_date)::DATE + 730, INTERVAL 1 DAY))::DATE AS d
    FROM checked_by_load
    WHERE load_time = 'infinity'
)
SELECT
    strftime(d, '%Y%m%d')::INTEGER AS date_key,
    d AS calendar_date,
    year(d)::INTEGER AS year,
    quarter(d)::INTEGER AS quarter,
    month(d)::INTEGER AS month,
    monthname(d) AS month_name,
    strftime(d, '%Y-%m') AS year_month,
    date_trunc('week', d)::DATE AS week_start,
    week(d)::INTEGER AS iso_week,
    isoyear(d)::INTEGER AS iso_year,
    isodow(d)::INTEGER AS day_of_week
FROM days
