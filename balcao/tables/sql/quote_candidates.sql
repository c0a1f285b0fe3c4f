-- The latest quote per product and competitor, before the fail rules.
SELECT DISTINCT ON (product_id, competitor) product_id, competitor, competitor_price, collected_at
FROM typed_quotes
ORDER BY product_id, competitor, collected_at DESC NULLS LAST, raw_price
