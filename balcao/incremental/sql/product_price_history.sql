WITH events AS (
    SELECT product_id, current_price AS price, price_band, NULL::TIMESTAMP AS valid_from FROM silver_products
    UNION ALL
    SELECT product_id, current_price, price_band, received_at
    FROM usable_product_records
    QUALIFY record_id = max(record_id) OVER (PARTITION BY product_id, received_at)
)
SELECT product_id, (row_number() OVER in_time)::INT AS version, price, price_band, valid_from,
       lead(valid_from) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM (
    SELECT * FROM events
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
)
WINDOW in_time AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
