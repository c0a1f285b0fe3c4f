SELECT row_number() OVER (ORDER BY revenue DESC, product_id) AS revenue_rank, product_id, product_name, category, brand,
       our_price, competitor_avg, competitor_max, gap_vs_avg_pct, revenue, units
FROM gold_price_position
WHERE our_price > competitor_max
QUALIFY revenue_rank <= 20
