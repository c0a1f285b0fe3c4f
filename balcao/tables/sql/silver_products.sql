SELECT *, CASE WHEN current_price <= 500 THEN 'BASICO' WHEN current_price <= 1000 THEN 'MEDIO' ELSE 'PREMIUM' END
              AS price_band
FROM product_candidates
WHERE product_id IS NOT NULL AND current_price > 0
