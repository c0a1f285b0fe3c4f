SELECT *, sold_at::DATE AS sale_date, (quantity * unit_price)::DECIMAL(18, 2) AS revenue
FROM (SELECT * REPLACE (try_cast(unit_price::VARCHAR AS DECIMAL(10, 2)) AS unit_price) FROM sales_feed)
WHERE sale_id IS NOT NULL AND sold_at IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
  AND quantity > 0 AND unit_price > 0 AND channel IN ('ecommerce', 'loja_fisica')
