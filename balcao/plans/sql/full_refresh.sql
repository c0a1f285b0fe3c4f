SELECT table_name, row_count, revenue::DECIMAL(18, 2) AS revenue
FROM (
    SELECT 'silver_sales' AS table_name, count(*) AS row_count, coalesce(sum(revenue), 0) AS revenue FROM silver_sales
    UNION ALL SELECT 'silver_products', count(*), NULL FROM silver_products
    UNION ALL SELECT 'silver_customers', count(*), NULL FROM silver_customers
    UNION ALL SELECT 'silver_competitor_prices', count(*), NULL FROM silver_competitor_prices
    UNION ALL SELECT 'gold_customer_segments', count(*), coalesce(sum(revenue), 0) FROM gold_customer_segments
    UNION ALL SELECT 'gold_sales_detail', count(*), coalesce(sum(revenue), 0) FROM gold_sales_detail
    UNION ALL SELECT 'gold_daily_sales', count(*), coalesce(sum(revenue), 0) FROM gold_daily_sales
    UNION ALL SELECT 'gold_hourly_sales', count(*), coalesce(sum(revenue), 0) FROM gold_hourly_sales
    UNION ALL SELECT 'gold_customer_sales', count(*), coalesce(sum(revenue), 0) FROM gold_customer_sales
    UNION ALL SELECT 'gold_catalog_sales', count(*), coalesce(sum(revenue), 0) FROM gold_catalog_sales
    UNION ALL SELECT 'gold_product_ranking', count(*), coalesce(sum(revenue), 0) FROM gold_product_ranking
    UNION ALL SELECT 'gold_price_position', count(*), coalesce(sum(revenue), 0) FROM gold_price_position
)
