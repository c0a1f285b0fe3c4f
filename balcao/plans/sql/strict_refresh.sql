WITH violations AS (
    SELECT 'silver_products' AS table_name,
           (SELECT count(*) FROM product_candidates) - (SELECT count(*) FROM silver_products) AS violating_rows
    UNION ALL SELECT 'silver_customers',
           (SELECT count(*) FROM customer_candidates) - (SELECT count(*) FROM silver_customers)
    UNION ALL SELECT 'silver_competitor_prices',
           (SELECT count(*) FROM quote_candidates) - (SELECT count(*) FROM silver_competitor_prices)
    UNION ALL SELECT 'silver_sales', (SELECT count(*) FROM rejected_sales)
)
SELECT table_name,
       CASE WHEN own.violating_rows > 0 THEN 'failed'
            WHEN EXISTS (
                SELECT 1 FROM violations AS other
                WHERE other.violating_rows > 0 AND CASE other.table_name
                    WHEN 'silver_products' THEN built.table_name <> 'silver_customers'
                    WHEN 'silver_sales' THEN built.table_name LIKE 'gold%'
                    WHEN 'silver_customers'
                        THEN built.table_name IN ('gold_customer_segments', 'gold_customer_sales', 'gold_sales_detail')
                    ELSE built.table_name = 'gold_price_position' END
            ) THEN 'skipped'
            ELSE 'published' END AS status,
       own.violating_rows, row_count
FROM full_refresh AS built
LEFT JOIN violations AS own USING (table_name)
