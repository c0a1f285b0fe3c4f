SELECT *, sold_at::DATE AS sale_date FROM sales_upsert
