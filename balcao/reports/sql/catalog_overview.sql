SELECT CASE grouping(category, brand) WHEN 1 THEN 'category' WHEN 2 THEN 'brand' ELSE 'all' END AS grain,
       CASE grouping(category, brand) WHEN 1 THEN category WHEN 2 THEN brand ELSE 'all' END AS label,
       count(*) AS product_count, count(*) FILTER (sale_count > 0) AS sold_product_count,
       count(DISTINCT category) AS category_count, coalesce(sum(units), 0)::BIGINT AS units,
       coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue
FROM gold_catalog_sales
GROUP BY GROUPING SETS ((), (category), (brand))
