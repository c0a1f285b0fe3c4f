SELECT received_at::DATE AS received_date, count(*) AS record_count, min(record_id) AS min_record_id,
       max(record_id) AS max_record_id, count(*) - count(sale_id) AS without_sale_id
FROM sales_feed
GROUP BY received_date
