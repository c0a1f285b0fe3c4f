SELECT received_at::DATE AS received_date, hour(received_at)::INT AS received_hour, count(*) AS record_count,
       count(*) FILTER (delay < 0) AS early_records, count(*) FILTER (delay > 3600) AS slow_records,
       count(*) FILTER (delay > 86400) AS late_records
FROM (SELECT received_at, epoch(received_at - sold_at) AS delay FROM sales_feed)
GROUP BY ALL
