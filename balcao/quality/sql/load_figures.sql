SELECT table_name, metric, sale_date::DATE AS sale_date, value::DECIMAL(24, 6) AS value
FROM (
    SELECT table_name, rule_name AS metric, NULL AS sale_date,
           ((2000000 * violations + checked_rows) // greatest(2 * checked_rows, 1) * 0.000001)::DECIMAL(24, 6) AS value
    FROM (SELECT * FROM fail_rule_report UNION ALL BY NAME SELECT * FROM warn_rule_report)
    UNION ALL SELECT 'silver_sales', 'raw_rows', NULL, count(*) FROM raw_sales
    UNION ALL SELECT 'silver_products', 'raw_rows', NULL, count(*) FROM raw_products
    UNION ALL SELECT 'silver_customers', 'raw_rows', NULL, count(*) FROM raw_customers
    UNION ALL SELECT 'silver_competitor_prices', 'raw_rows', NULL, count(*) FROM raw_competitor_prices
    UNION ALL SELECT 'silver_sales', 'clean_rows', NULL, count(*) FROM accepted_sales
    UNION ALL SELECT 'silver_products', 'clean_rows', NULL, count(*) FROM silver_products
    UNION ALL SELECT 'silver_customers', 'clean_rows', NULL, count(*) FROM silver_customers
    UNION ALL SELECT 'silver_competitor_prices', 'clean_rows', NULL, count(*) FROM silver_competitor_prices
    UNION ALL SELECT 'silver_sales', 'revenue', NULL, coalesce(sum(revenue), 0)::DECIMAL(24, 6) FROM accepted_sales
    UNION ALL SELECT 'silver_sales', 'daily_revenue', sale_date, sum(revenue)::DECIMAL(24, 6)
              FROM accepted_sales GROUP BY sale_date
)
