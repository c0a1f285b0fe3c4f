SELECT category, channel, count(*) AS sale_count, count(*) FILTER (unit_price < current_price) AS discounted_sales,
       sum(quantity * current_price)::DECIMAL(18, 2) AS list_value,
       sum(quantity * greatest(current_price - unit_price, 0))::DECIMAL(18, 2) AS markdowns,
       sum(quantity * greatest(unit_price - current_price, 0))::DECIMAL(18, 2) AS markups,
       sum(revenue) / list_value AS price_realisation
FROM accepted_sales
JOIN silver_products USING (product_id)
WHERE unit_price BETWEEN 0.5 * current_price AND 2 * current_price
GROUP BY category, channel
