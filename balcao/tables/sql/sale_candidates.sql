-- One row per sale id with its price in cents, before the fail rules.
SELECT * REPLACE (try_cast(unit_price::VARCHAR AS DECIMAL(10, 2)) AS unit_price)
FROM (
    SELECT DISTINCT ON (sale_id) * FROM raw_sales
    ORDER BY sale_id, sold_at, customer_id, product_id, channel, quantity, unit_price
)
