SELECT weekday_num, weekday, count(DISTINCT sale_date) AS day_count, sum(revenue) / day_count AS avg_revenue
FROM silver_sales
GROUP BY weekday_num, weekday
