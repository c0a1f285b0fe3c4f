SELECT sale_date, hour(sold_at)::INT AS hour, channel, count(*) AS sale_count, sum(quantity)::BIGINT AS units,
       sum(revenue)::DECIMAL(18, 2) AS revenue, count(DISTINCT customer_id) AS unique_customers
FROM (
    SELECT * FROM usable_sales_records
    WHERE received_at >= sold_at AND received_at <= sold_at + INTERVAL 24 HOURS
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY received_at, record_id) = 1
)
GROUP BY ALL
