-- The current weekly series of the products.
-- uses: product_series_by_load
SELECT * EXCLUDE (load_time) FROM product_series_by_load WHERE load_time = 'infinity'
