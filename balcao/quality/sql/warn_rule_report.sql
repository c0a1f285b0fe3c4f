SELECT *, violations / nullif(checked_rows, 0) AS violation_rate
FROM (
    SELECT 'silver_sales' AS table_name, 'product_listed' AS rule_name, count(*) AS checked_rows,
           count(*) FILTER (NOT product_listed) AS violations FROM silver_sales
    UNION ALL
    SELECT 'silver_sales', 'sold_after_listing', count(*), count(*) FILTER (sold_before_listing) FROM silver_sales
    UNION ALL
    SELECT 'silver_sales', 'price_in_range', count(*), count(*) FILTER (suspicious_price) FROM silver_sales
    UNION ALL
    SELECT 'silver_competitor_prices', 'price_plausible', count(*), count(*) FILTER (suspicious_price)
    FROM silver_competitor_prices
)
