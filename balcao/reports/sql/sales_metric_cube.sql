SELECT coalesce(nullif(concat_ws(',',
           if(grouping(channel) = 0, 'channel', NULL), if(grouping(region) = 0, 'region', NULL),
           if(grouping(category) = 0, 'category', NULL), if(grouping(segment) = 0, 'segment', NULL)
       ), ''), 'all') AS grain,
       channel, region, category, segment, count(*) AS sale_count, sum(quantity)::BIGINT AS units,
       sum(revenue)::DECIMAL(18, 2) AS revenue,
       (((200 * sum(revenue))::BIGINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(18, 2) AS avg_ticket,
       count(DISTINCT customer_id) AS unique_customers
FROM gold_sales_detail
GROUP BY CUBE (channel, region, category, segment)
HAVING count(*) > 0
