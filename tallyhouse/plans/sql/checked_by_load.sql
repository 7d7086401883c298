-- Every line that has a header, with the codes of the rules it breaks, as of each load time.
-- uses: details_by_load, headers_by_load
SELECT
    load_time, line_id, order_id, order_date, customer_id,
    coalesce(salesperson_id, -1) AS salesperson_id,
    coalesce(territory_id, -1) AS territory_id,
    product_id, offer_id, status, is_online, order_qty, unit_price, discount,
    line_total AS net_sales,
    strftime(order_date, '%Y%m%d')::INTEGER AS date_key,
    greatest(line.modified_date, header.modified_date) AS source_modified,
    line.seen_at,
    if(order_qty > 0, '', 'INVALID_QUANTITY;')
        || if(unit_price >= 0, '', 'INVALID_PRICE;')
        || if(discount BETWEEN 0 AND 1, '', 'INVALID_DISCOUNT;')
        || if(year(order_date) >= 1900, '', 'INVALID_DATE;')
        || if(status BETWEEN 1 AND 6, '', 'INVALID_STATUS;')
        || if(abs(order_qty * unit_price * (1 - discount) - line_total) > 0.01, 'AMOUNT_MISMATCH;', '') AS reason
FROM details_by_load AS line JOIN headers_by_load AS header USING (load_time, order_id)
