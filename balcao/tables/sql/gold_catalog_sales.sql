SELECT product_id, product_name, category, brand, coalesce(sale_count, 0) AS sale_count, coalesce(units, 0) AS units,
       coalesce(revenue, 0)::DECIMAL(18, 2) AS revenue, avg_price, avg_ticket
FROM silver_products
LEFT JOIN product_sales_totals USING (product_id)
