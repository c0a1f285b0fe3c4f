WITH fresh AS (
    SELECT product_id, count(*) AS quotes, min(competitor_price) AS low, max(competitor_price) AS high,
           ((200 * sum(competitor_price))::BIGINT + quotes) // (2 * quotes) * 0.01 AS mean
    FROM silver_competitor_prices
    WHERE collected_at >= TIMESTAMP '2025-12-12'
    GROUP BY product_id
)
SELECT product_id, our_price, competitor_count, (competitor_count - coalesce(quotes, 0))::INT AS stale_quotes,
       price_class,
       CASE WHEN our_price > high THEN 'MAIS_CARO_QUE_TODOS' WHEN our_price > mean THEN 'ACIMA_DA_MEDIA'
            WHEN our_price = mean THEN 'NA_MEDIA' WHEN our_price >= low THEN 'ABAIXO_DA_MEDIA'
            WHEN our_price < low THEN 'MAIS_BARATO_QUE_TODOS' END AS fresh_price_class
FROM gold_price_position
LEFT JOIN fresh USING (product_id)
WHERE price_class IS DISTINCT FROM fresh_price_class
