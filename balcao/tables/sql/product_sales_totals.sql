SELECT product_id, count(*) AS sale_count, sum(quantity)::BIGINT AS units, sum(revenue)::DECIMAL(18, 2) AS revenue,
       (((200 * sum(unit_price))::BIGINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(10, 2) AS avg_price,
       (((200 * sum(revenue))::BIGINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(18, 2) AS avg_ticket
FROM accepted_sales
GROUP BY product_id
