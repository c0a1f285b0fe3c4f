WITH buyers AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer_id, date_trunc('month', min(sale_date))::DATE AS cohort_month FROM accepted_sales GROUP BY 1)
)
SELECT cohort_month, date_diff('month', cohort_month, sale_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       sum(revenue)::DECIMAL(18, 2) AS revenue
FROM accepted_sales
JOIN buyers USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
