SELECT sale_date, channel, count(DISTINCT (customer_id, sold_at)) AS checkouts,
       count(DISTINCT (customer_id, sold_at)) FILTER (lines > 1) AS multi_line_checkouts,
       count(*) / checkouts AS lines_per_checkout, sum(revenue)::DECIMAL(18, 2) AS revenue,
       (((200 * sum(revenue))::BIGINT + checkouts) // (2 * checkouts) * 0.01)::DECIMAL(18, 2) AS avg_checkout
FROM (SELECT *, count(*) OVER (PARTITION BY customer_id, sold_at, channel) AS lines FROM accepted_sales)
GROUP BY sale_date, channel
