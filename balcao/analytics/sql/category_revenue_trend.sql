WITH daily AS (
    SELECT category, sale_date, sum(revenue)::DECIMAL(18, 2) AS revenue FROM gold_sales_detail GROUP BY ALL
)
SELECT today.*, sum(if(today.sale_date - past.sale_date < 7, past.revenue, 0))::DECIMAL(18, 2) AS revenue_7d,
       sum(if(today.sale_date - past.sale_date >= 7, past.revenue, 0))::DECIMAL(18, 2) AS previous_7d,
       revenue_7d / nullif(previous_7d, 0) AS growth_ratio
FROM daily AS today
JOIN daily AS past ON past.category = today.category AND today.sale_date - past.sale_date BETWEEN 0 AND 13
GROUP BY today.category, today.sale_date, today.revenue
