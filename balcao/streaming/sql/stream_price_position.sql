SELECT product_id, our_price, competitor_avg, competitor_min, competitor_max, competitor_count, gap_vs_avg_pct,
       price_class, has_suspicious_quote, max(collected_at) AS last_collected_at
FROM gold_price_position
JOIN silver_competitor_prices USING (product_id)
GROUP BY ALL
