WITH changed AS (
    SELECT * FROM sales_upsert WHERE outcome <> 'unchanged'
), dates AS (
    SELECT sold_at::DATE AS day FROM changed
    UNION SELECT sale_date FROM accepted_sales SEMI JOIN changed USING (sale_id)
)
SELECT *, sale_date IN (SELECT day FROM dates) AS refreshed
FROM (
    SELECT sold_at::DATE AS sale_date, channel, count(*) AS sale_count, sum(quantity)::BIGINT AS units,
           sum(revenue)::DECIMAL(18, 2) AS revenue,
           (((200 * sum(revenue))::BIGINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(18, 2) AS avg_ticket,
           sum(if(unit_price > (SELECT price_limit FROM sales_price_limit), revenue, 0))::DECIMAL(18, 2)
               AS suspicious_revenue
    FROM sales_upsert
    GROUP BY sale_date, channel
)
