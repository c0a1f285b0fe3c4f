SELECT quote.*, coalesce(10 * competitor_price < 6 * current_price, false) AS suspicious_price
FROM quote_candidates AS quote
LEFT JOIN silver_products USING (product_id)
WHERE product_id IS NOT NULL AND competitor_price > 0
