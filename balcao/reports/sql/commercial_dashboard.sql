WITH sales AS (
    SELECT *, if(channel = 'ecommerce', 'E-commerce', 'Loja física') AS shop FROM gold_sales_detail
)
SELECT widget, label, series, value::DECIMAL(24, 6) AS value
FROM (
    SELECT 'revenue' AS widget, 'all' AS label, 'all' AS series, coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS value
    FROM sales
    UNION ALL SELECT 'sale_count', 'all', 'all', count(*) FROM sales
    UNION ALL SELECT 'units', 'all', 'all', coalesce(sum(quantity), 0)::BIGINT FROM sales
    UNION ALL SELECT 'avg_ticket', 'all', 'all',
                     (((2000000 * sum(revenue))::HUGEINT + count(*)) // (2 * count(*)))::DECIMAL(24, 0) * 0.000001
              FROM sales
    UNION ALL SELECT 'revenue_by_day_channel', sale_date::VARCHAR, shop, sum(revenue)::DECIMAL(18, 2)
              FROM sales GROUP BY sale_date, shop
    UNION ALL SELECT 'revenue_by_channel', shop, 'all', sum(revenue)::DECIMAL(18, 2) FROM sales GROUP BY shop
    UNION ALL SELECT 'revenue_by_hour', printf('%02d', hour), 'all', sum(revenue)::DECIMAL(18, 2)
              FROM sales GROUP BY hour
    UNION ALL SELECT 'revenue_by_category', category, 'all', sum(revenue)::DECIMAL(18, 2) FROM sales GROUP BY category
)
