SELECT product_id, product_name, category, our_price, competitor_avg AS target_price,
       (our_price - competitor_avg)::DECIMAL(10, 2) AS price_cut, units,
       (price_cut * units)::DECIMAL(18, 2) AS revenue_at_stake,
       row_number() OVER (PARTITION BY category ORDER BY revenue_at_stake DESC, product_id) AS rank_in_category
FROM gold_price_position
WHERE our_price > competitor_max AND NOT has_suspicious_quote
