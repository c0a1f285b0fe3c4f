SELECT revenue_rank, customer_id, customer_name, segment, region, sale_count, revenue, avg_ticket
FROM gold_customer_segments
WHERE revenue_rank <= 20
