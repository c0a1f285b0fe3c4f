SELECT sale_date, weekday, weekday_num, hour, channel, count(*) AS sale_count, sum(quantity)::BIGINT AS units,
       sum(revenue)::DECIMAL(18, 2) AS revenue, count(DISTINCT customer_id) AS unique_customers
FROM silver_sales
GROUP BY ALL
