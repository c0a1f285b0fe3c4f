SELECT *, CASE WHEN current_price <= 500 THEN 'BASICO' WHEN current_price <= 1000 THEN 'MEDIO' ELSE 'PREMIUM' END
              AS price_band
FROM (
    SELECT * REPLACE (trim(product_name, ' ') AS product_name,
                      try_cast(current_price::VARCHAR AS DECIMAL(10, 2)) AS current_price)
    FROM product_feed
)
WHERE product_id IS NOT NULL AND current_price > 0
