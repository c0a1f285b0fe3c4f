SELECT *, revenue / sum(revenue) OVER (PARTITION BY channel) AS revenue_share
FROM (
    SELECT channel, hour, count(*) AS sale_count, sum(revenue)::DECIMAL(18, 2) AS revenue
    FROM silver_sales
    GROUP BY channel, hour
)
QUALIFY row_number() OVER (PARTITION BY channel ORDER BY revenue DESC, hour) = 1
