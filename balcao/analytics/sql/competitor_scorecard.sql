SELECT competitor, category, count(*) AS quoted_products, count(*) / max(category_size) AS coverage,
       count(*) FILTER (competitor_price < current_price) AS undercuts, count(*) FILTER (place = 1) AS lowest_quotes,
       count(*) FILTER (suspicious_price) AS suspicious_quotes, avg(competitor_price / current_price) AS price_index
FROM (SELECT *, rank() OVER (PARTITION BY product_id ORDER BY competitor_price) AS place FROM silver_competitor_prices)
JOIN (SELECT *, count(*) OVER (PARTITION BY category) AS category_size FROM silver_products) USING (product_id)
GROUP BY competitor, category
