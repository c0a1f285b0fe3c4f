SELECT product_id, coalesce(max(n) FILTER (channel = 'ecommerce'), 0) AS online_sales,
       coalesce(max(n) FILTER (channel = 'loja_fisica'), 0) AS store_sales,
       max(price) FILTER (channel = 'ecommerce') AS online_price,
       max(price) FILTER (channel = 'loja_fisica') AS store_price,
       (store_price - online_price)::DECIMAL(18, 2) AS spread
FROM (
    SELECT product_id, channel, count(*) AS n,
           (((200 * sum(unit_price))::BIGINT + n) // (2 * n) * 0.01)::DECIMAL(10, 2) AS price
    FROM accepted_sales
    GROUP BY product_id, channel
)
GROUP BY product_id
