SELECT sale_date, channel, count(*) AS sale_count, sum(quantity)::BIGINT AS units,
       sum(revenue)::DECIMAL(18, 2) AS revenue,
       (((200 * sum(revenue))::BIGINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(18, 2) AS avg_ticket,
       sum(if(suspicious_price, revenue, 0))::DECIMAL(18, 2) AS suspicious_revenue
FROM silver_sales
GROUP BY sale_date, channel
