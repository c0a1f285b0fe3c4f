-- One cleaned row per product id, before the fail rules.
SELECT product_id, trim(product_name, ' ') AS product_name, category, brand,
       try_cast(current_price::VARCHAR AS DECIMAL(10, 2)) AS current_price, created_at
FROM (
    SELECT DISTINCT ON (product_id) * FROM raw_products
    ORDER BY product_id, product_name, category, brand, current_price, created_at
)
