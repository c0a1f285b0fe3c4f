SELECT customer_id, customer_name, region, sale_count, revenue, avg_ticket, revenue_rank AS vip_rank,
       revenue / sum(revenue) OVER () AS share_of_vip_revenue, avg(avg_ticket) OVER () AS vip_avg_ticket
FROM gold_customer_segments
WHERE segment = 'VIP'
