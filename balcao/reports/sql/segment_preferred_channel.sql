SELECT *, revenue / sum(revenue) OVER (PARTITION BY segment) AS revenue_share,
       row_number() OVER (PARTITION BY segment ORDER BY revenue DESC, channel) = 1 AS preferred
FROM (
    SELECT segment, channel, count(*) AS sale_count, count(DISTINCT customer_id) AS unique_customers,
           sum(revenue)::DECIMAL(18, 2) AS revenue
    FROM gold_sales_detail
    WHERE segment IS NOT NULL
    GROUP BY segment, channel
)
