WITH market AS (
    SELECT product_id, ((200 * sum(competitor_price))::BIGINT + count(*)) // (2 * count(*)) AS mean,
           (100 * min(competitor_price))::BIGINT AS low, (100 * max(competitor_price))::BIGINT AS high,
           count(*)::INT AS competitor_count, bool_or(suspicious_price) AS has_suspicious_quote
    FROM silver_competitor_prices
    GROUP BY product_id
)
SELECT product_id, product_name, category, brand, current_price AS our_price,
       (mean * 0.01)::DECIMAL(10, 2) AS competitor_avg, (low * 0.01)::DECIMAL(10, 2) AS competitor_min,
       (high * 0.01)::DECIMAL(10, 2) AS competitor_max, competitor_count,
       (sign(ours - mean) * ((20000 * abs(ours - mean) + mean) // (2 * mean)) * 0.01)::DECIMAL(18, 2) AS gap_vs_avg_pct,
       (sign(ours - low) * ((20000 * abs(ours - low) + low) // (2 * low)) * 0.01)::DECIMAL(18, 2) AS gap_vs_min_pct,
       CASE WHEN ours = mean THEN 'NA_MEDIA'
            WHEN ours > mean THEN if(ours > high, 'MAIS_CARO_QUE_TODOS', 'ACIMA_DA_MEDIA')
            ELSE if(ours < low, 'MAIS_BARATO_QUE_TODOS', 'ABAIXO_DA_MEDIA') END AS price_class,
       has_suspicious_quote, revenue, units
FROM (SELECT product_id, current_price, (100 * current_price)::BIGINT AS ours FROM silver_products)
JOIN market USING (product_id)
JOIN gold_catalog_sales USING (product_id)
