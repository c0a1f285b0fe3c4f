SELECT count(*) AS sold_products, count(*) FILTER (prices > 1) AS multi_price_products,
       avg((prices > 1)::INT) AS multi_price_share, max(prices) AS most_prices
FROM (SELECT count(DISTINCT unit_price) AS prices FROM accepted_sales GROUP BY product_id)
