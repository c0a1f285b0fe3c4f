SELECT row_number() OVER (ORDER BY units DESC, product_id) AS units_rank, product_id, product_name, category,
       units, sale_count, revenue
FROM gold_product_ranking
QUALIFY units_rank <= 10
