SELECT *, (sales_revenue - mart_revenue)::DECIMAL(18, 2) AS difference, abs(difference) <= 0.01 AS matches
FROM (
    SELECT table_name, revenue AS mart_revenue,
           (SELECT revenue FROM full_refresh WHERE table_name = 'silver_sales') AS sales_revenue
    FROM full_refresh
    WHERE table_name LIKE 'gold%'
)
