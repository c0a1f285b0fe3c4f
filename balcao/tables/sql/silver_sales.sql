SELECT sale_id, sold_at, sale_date, hour(sold_at)::INT AS hour, (dayofweek(sold_at) + 1)::INT AS weekday_num,
       ['Domingo', 'Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado'][weekday_num] AS weekday,
       customer_id, product_id, channel, quantity, unit_price,
       coalesce(unit_price > (SELECT price_limit FROM sales_price_limit), false) AS suspicious_price,
       revenue, created_at IS NOT NULL AS product_listed,
       coalesce(sold_at < created_at, false) AS sold_before_listing, NOT sold_before_listing AS sold_after_listing
FROM accepted_sales
LEFT JOIN silver_products USING (product_id)
