SELECT *, suspicious_revenue / revenue AS suspicious_share
FROM (
    SELECT sale_date, sum(revenue)::DECIMAL(18, 2) AS revenue, count(*) FILTER (suspicious_price) AS suspicious_sales,
           sum(if(suspicious_price, revenue, 0))::DECIMAL(18, 2) AS suspicious_revenue
    FROM silver_sales
    GROUP BY sale_date
)
