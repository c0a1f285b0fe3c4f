SELECT sale_id, new.sold_at, new.customer_id, new.product_id, new.channel, new.quantity, new.unit_price, new.revenue,
       record_id,
       CASE WHEN old.sale_id IS NULL THEN 'inserted'
            WHEN (new.sold_at, new.customer_id, new.product_id, new.channel, new.quantity, new.unit_price)
               = (old.sold_at, old.customer_id, old.product_id, old.channel, old.quantity, old.unit_price)
                THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM (
    SELECT DISTINCT ON (sale_id) *
    FROM (SELECT * FROM accepted_sales UNION ALL BY NAME SELECT * FROM usable_sales_records)
    ORDER BY sale_id, received_at DESC NULLS LAST, record_id DESC
) AS new
LEFT JOIN accepted_sales AS old USING (sale_id)
