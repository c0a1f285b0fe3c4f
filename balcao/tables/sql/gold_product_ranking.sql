SELECT product.*, sale_count, units, revenue, avg_ticket,
       row_number() OVER (ORDER BY revenue DESC, product_id) AS revenue_rank,
       row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS category_rank
FROM (
    SELECT DISTINCT product_id, product_name, category, brand, price_band, product_listed FROM gold_sales_detail
) AS product
JOIN product_sales_totals USING (product_id)
