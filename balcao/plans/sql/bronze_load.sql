SELECT 'raw_sales' AS source, 'bronze_sales' AS table_name, count(*) AS row_count FROM raw_sales
UNION ALL SELECT 'raw_products', 'bronze_products', count(*) FROM raw_products
UNION ALL SELECT 'raw_customers', 'bronze_customers', count(*) FROM raw_customers
UNION ALL SELECT 'raw_competitor_prices', 'bronze_competitor_prices', count(*) FROM raw_competitor_prices
