SELECT category, count(*) AS sale_count, if(min(x) < max(x), regr_slope(y, x), NULL) AS elasticity,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept
FROM (
    SELECT category, ln((100 * unit_price)::BIGINT / (100 * current_price)::BIGINT) AS x, ln(quantity) AS y
    FROM accepted_sales
    JOIN silver_products USING (product_id)
    WHERE category IS NOT NULL AND unit_price BETWEEN 0.5 * current_price AND 2 * current_price
)
GROUP BY category
