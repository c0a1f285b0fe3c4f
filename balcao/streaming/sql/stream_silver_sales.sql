SELECT sale_id, record_id, sold_at, sale_date, customer_id, product_id, channel, quantity, unit_price, revenue,
       coalesce(unit_price > (SELECT price_limit FROM sales_price_limit), false) AS suspicious_price,
       created_at IS NOT NULL AS product_listed, coalesce(sold_at < created_at, false) AS sold_before_listing
FROM usable_sales_records
LEFT JOIN silver_products USING (product_id)
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY received_at DESC, record_id DESC) = 1
