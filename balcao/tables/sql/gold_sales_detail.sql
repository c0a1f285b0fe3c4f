SELECT sale_id, sold_at, sale_date, weekday, weekday_num, hour, channel, product_id,
       coalesce(product_name, 'Produto não cadastrado') AS product_name,
       coalesce(category, 'Produto não cadastrado') AS category,
       coalesce(brand, 'Não cadastrado') AS brand, coalesce(price_band, 'Não cadastrado') AS price_band,
       customer_id, customer_name, state, region, segment, quantity, unit_price, sale.revenue,
       product_listed, sold_before_listing
FROM silver_sales AS sale
LEFT JOIN silver_products USING (product_id)
LEFT JOIN gold_customer_segments USING (customer_id)
