-- How many rows go from each label under the former limits to each under the present ones.
WITH customer AS (
    SELECT customer_id, segment,
           CASE WHEN revenue < 5000 THEN 'REGULAR' WHEN revenue < 10000 THEN 'TOP_TIER' ELSE 'VIP' END AS former
    FROM gold_customer_segments
), product AS (
    SELECT product_id,
           CASE WHEN current_price <= 300 THEN 'BASICO' WHEN current_price <= 800 THEN 'MEDIO' ELSE 'PREMIUM' END
               AS former
    FROM silver_products
)
SELECT *, count(*) AS row_count
FROM (
    SELECT 'gold_customer_segments' AS table_name, 'segment' AS column_name, former AS old_value, segment AS new_value
    FROM customer
    UNION ALL SELECT 'gold_sales_detail', 'segment', former, sale.segment
              FROM gold_sales_detail AS sale LEFT JOIN customer USING (customer_id)
    UNION ALL SELECT 'gold_sales_detail', 'price_band', coalesce(former, price_band), price_band
              FROM gold_sales_detail LEFT JOIN product USING (product_id)
    UNION ALL SELECT 'gold_product_ranking', 'price_band', coalesce(former, price_band), price_band
              FROM gold_product_ranking LEFT JOIN product USING (product_id)
    UNION ALL SELECT 'gold_price_position', 'has_suspicious_quote', (2 * competitor_min < our_price)::VARCHAR,
                     has_suspicious_quote::VARCHAR
              FROM gold_price_position
)
GROUP BY ALL
