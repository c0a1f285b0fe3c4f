SELECT sales_feed.received_at::DATE AS received_date, count(*) AS record_count,
       count(*) - count(usable.sale_id) AS rejected_count,
       count(usable.sale_id) FILTER (created_at IS NULL) AS unlisted_count,
       20 * rejected_count >= record_count AS rejected_alert,
       count(usable.sale_id) > 0 AND 100 * unlisted_count >= count(usable.sale_id) AS unlisted_alert
FROM sales_feed
LEFT JOIN usable_sales_records AS usable USING (record_id)
LEFT JOIN silver_products ON silver_products.product_id = usable.product_id
GROUP BY received_date
