WITH gaps AS (
    SELECT category,
           sign(sum(gap_vs_avg_pct))::INT
               * (((2000000 * abs(sum(gap_vs_avg_pct)))::BIGINT + count(*)) // (2 * count(*))) * 0.000001 AS gap
    FROM gold_price_position
    GROUP BY category
)
SELECT widget, label, value::DECIMAL(24, 6) AS value, sort_order::INT AS sort_order
FROM (
    SELECT 'products_monitored' AS widget, 'all' AS label, count(*) AS value, NULL AS sort_order
    FROM gold_price_position
    UNION ALL SELECT 'confirmed_dearest', 'all', count(*), NULL FROM repricing_candidates
    UNION ALL SELECT 'revenue', 'all', coalesce(sum(revenue), 0)::DECIMAL(18, 2), NULL FROM gold_price_position
    UNION ALL SELECT 'suspicious_products', 'all', count(*), NULL FROM gold_price_position WHERE has_suspicious_quote
    UNION ALL SELECT 'products_by_price_class', price_class, count(*), NULL
              FROM gold_price_position GROUP BY price_class
    UNION ALL SELECT 'revenue_by_price_class', price_class, sum(revenue)::DECIMAL(18, 2),
                     row_number() OVER (ORDER BY sum(revenue) DESC, price_class)
              FROM gold_price_position GROUP BY price_class
    UNION ALL SELECT 'price_gap_by_category', category, gap, row_number() OVER (ORDER BY gap DESC, category) FROM gaps
)
