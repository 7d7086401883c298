-- The values of the three slicers in order.
-- uses: dim_date_calendar, dim_product_history, dim_territory_history
SELECT slicer, value, (row_number() OVER (PARTITION BY slicer ORDER BY value))::INTEGER AS position
FROM (
    SELECT 'year' AS slicer, printf('%04d', year) AS value FROM dim_date_calendar
    UNION SELECT 'category', category FROM dim_product_history
    UNION SELECT 'territory', territory_name FROM dim_territory_history
)
