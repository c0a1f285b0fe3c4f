-- Every row of the twelve tables as text, with its key.
SELECT 'silver_sales' AS table_name, to_json(row(sale_id)) AS key, to_json(t) AS content
FROM silver_sales AS t
UNION ALL SELECT 'silver_products', to_json(row(product_id)), to_json(t)
          FROM silver_products AS t
UNION ALL SELECT 'silver_customers', to_json(row(customer_id)), to_json(t)
          FROM silver_customers AS t
UNION ALL SELECT 'silver_competitor_prices', to_json(row(product_id, competitor)), to_json(t)
          FROM silver_competitor_prices AS t
UNION ALL SELECT 'gold_customer_segments', to_json(row(customer_id)), to_json(t)
          FROM gold_customer_segments AS t
UNION ALL SELECT 'gold_sales_detail', to_json(row(sale_id)), to_json(t)
          FROM gold_sales_detail AS t
UNION ALL SELECT 'gold_daily_sales', to_json(row(sale_date, channel)), to_json(t)
          FROM gold_daily_sales AS t
UNION ALL SELECT 'gold_hourly_sales', to_json(row(sale_date, hour, channel)), to_json(t)
          FROM gold_hourly_sales AS t
UNION ALL SELECT 'gold_customer_sales', to_json(row(customer_id)), to_json(t)
          FROM gold_customer_sales AS t
UNION ALL SELECT 'gold_catalog_sales', to_json(row(product_id)), to_json(t)
          FROM gold_catalog_sales AS t
UNION ALL SELECT 'gold_product_ranking', to_json(row(product_id)), to_json(t)
          FROM gold_product_ranking AS t
UNION ALL SELECT 'gold_price_position', to_json(row(product_id)), to_json(t)
          FROM gold_price_position AS t
