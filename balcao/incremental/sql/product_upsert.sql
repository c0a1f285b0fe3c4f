SELECT new.* EXCLUDE (received_at),
       CASE WHEN old.product_id IS NULL THEN 'inserted'
            WHEN (new.product_name, new.category, new.brand, new.current_price, new.created_at) IS DISTINCT FROM
                 (old.product_name, old.category, old.brand, old.current_price, old.created_at) THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM (
    SELECT DISTINCT ON (product_id) *
    FROM (SELECT * FROM silver_products UNION ALL BY NAME SELECT * FROM usable_product_records)
    ORDER BY product_id, received_at DESC NULLS LAST, record_id DESC
) AS new
LEFT JOIN silver_products AS old USING (product_id)
