SELECT quote.product_id, competitor, collected_at, competitor_price, current_price AS our_price,
       coalesce(sum(quantity) FILTER (sold_at < collected_at), 0)::BIGINT AS units_before,
       coalesce(sum(quantity) FILTER (sold_at >= collected_at), 0)::BIGINT AS units_after,
       coalesce(sum(revenue) FILTER (sold_at >= collected_at), 0)::DECIMAL(18, 2) AS revenue_after
FROM competitor_price_history AS quote
JOIN silver_products USING (product_id)
LEFT JOIN accepted_sales AS sale ON sale.product_id = quote.product_id
    AND sold_at >= collected_at - INTERVAL 24 HOURS AND sold_at < collected_at + INTERVAL 24 HOURS
WHERE 10 * competitor_price < 6 * current_price
GROUP BY ALL
