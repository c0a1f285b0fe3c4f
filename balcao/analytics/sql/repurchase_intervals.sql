SELECT customer_id, count(*) AS purchase_days, avg(gap) AS mean_gap_days, median(gap) AS median_gap_days,
       max(gap)::INT AS longest_gap_days, arg_max(gap, sale_date)::INT AS last_gap_days
FROM (
    SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS gap
    FROM (SELECT DISTINCT customer_id, sale_date FROM accepted_sales)
)
GROUP BY customer_id
HAVING count(*) > 1
