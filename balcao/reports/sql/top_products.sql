SELECT revenue_rank, product_id, product_name, category, revenue, units, sale_count
FROM gold_product_ranking
WHERE revenue_rank <= 10
