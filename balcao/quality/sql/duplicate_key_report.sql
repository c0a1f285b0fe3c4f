WITH per_key AS (
    SELECT 'raw_sales' AS table_name, count(*) AS copies, count(DISTINCT r) AS variants
    FROM raw_sales AS r GROUP BY sale_id
    UNION ALL SELECT 'raw_products', count(*), count(DISTINCT r) FROM raw_products AS r GROUP BY product_id
    UNION ALL SELECT 'raw_customers', count(*), count(DISTINCT r) FROM raw_customers AS r GROUP BY customer_id
    UNION ALL SELECT 'raw_competitor_prices', count(*), count(DISTINCT r)
              FROM raw_competitor_prices AS r GROUP BY product_id, competitor
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count, count(copies) AS key_count,
       count(*) FILTER (copies > 1) AS repeated_keys, count(*) FILTER (variants > 1) AS conflicting_keys,
       row_count - key_count AS surplus_rows
FROM unnest(['raw_sales', 'raw_products', 'raw_customers', 'raw_competitor_prices']) AS exports (table_name)
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
