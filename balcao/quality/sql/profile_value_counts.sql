SELECT column_name, value, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM (
    SELECT 'channel' AS column_name, channel AS value FROM raw_sales
    UNION ALL SELECT 'category', category FROM raw_products
    UNION ALL SELECT 'state', state FROM raw_customers
    UNION ALL SELECT 'country', country FROM raw_customers
    UNION ALL SELECT 'competitor', competitor FROM raw_competitor_prices
)
GROUP BY column_name, value
