WITH uses AS (
    SELECT 'sale_product' AS relation, 'product' AS kind, product_id AS id, revenue FROM accepted_sales
    UNION ALL SELECT 'sale_customer', 'customer', customer_id, revenue FROM accepted_sales
    UNION ALL SELECT 'quote_product', 'product', product_id, NULL FROM silver_competitor_prices
), clean AS (
    SELECT 'product' AS kind, product_id AS id FROM silver_products
    UNION ALL SELECT 'customer', customer_id FROM silver_customers
), exported AS (
    SELECT 'product' AS kind, product_id AS id FROM raw_products
    UNION ALL SELECT 'customer', customer_id FROM raw_customers
), missing AS (
    SELECT relation, kind, id, count(*) AS row_count, sum(revenue)::DECIMAL(18, 2) AS revenue
    FROM uses ANTI JOIN clean USING (kind, id)
    GROUP BY ALL
)
SELECT relation, id AS missing_id, row_count, revenue,
       CASE WHEN id IN (SELECT id FROM exported WHERE kind = missing.kind) THEN 'rejected'
            WHEN lower(trim(id, ' ')) IN (SELECT lower(trim(id, ' ')) FROM clean WHERE kind = missing.kind)
                THEN 'misspelled'
            ELSE 'unknown' END AS cause
FROM missing
