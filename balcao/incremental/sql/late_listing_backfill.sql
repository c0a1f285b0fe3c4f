SELECT *
FROM (
    SELECT sale_id, product_id, sold_at, revenue, product_listed AS was_listed,
           created_at IS NOT NULL AS product_listed, sold_before_listing AS was_before_listing,
           coalesce(sold_at < created_at, false) AS sold_before_listing
    FROM silver_sales
    LEFT JOIN product_upsert USING (product_id)
)
WHERE was_listed <> product_listed OR was_before_listing <> sold_before_listing
