SELECT * EXCLUDE (base, gap),
       (sign(gap) * ((20000 * abs(gap) + base) // (2 * base)) * 0.01)::DECIMAL(18, 2) AS gap_vs_min_pct
FROM (
    SELECT sale_id, sale.product_id, sold_at, unit_price, count(competitor)::INT AS competitor_count,
           min(competitor_price) AS market_min,
           first(competitor ORDER BY competitor_price, competitor) AS cheapest_competitor,
           (100 * market_min)::BIGINT AS base, (100 * unit_price)::BIGINT - base AS gap
    FROM accepted_sales AS sale
    LEFT JOIN competitor_price_history AS quote
        ON quote.product_id = sale.product_id AND collected_at <= sold_at AND sold_at < coalesce(valid_to, 'infinity')
    GROUP BY sale_id, sale.product_id, sold_at, unit_price
)
