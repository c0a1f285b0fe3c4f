WITH spending AS (
    SELECT customer_id, category, sum(revenue) AS spent, max(sale_date) AS latest
    FROM gold_sales_detail
    WHERE sale_date <= DATE '2026-01-11'
    GROUP BY customer_id, category
)
SELECT customer_id, customer_name, region, if(count(spent) = 0, 'never_bought', 'lapsed') AS reason,
       max(latest) AS last_purchase, (DATE '2026-01-11' - max(latest))::INT AS idle_days,
       coalesce(sum(spent), 0)::DECIMAL(18, 2) AS revenue, first(category ORDER BY spent DESC, category) AS top_category
FROM silver_customers
LEFT JOIN spending USING (customer_id)
GROUP BY customer_id, customer_name, region
HAVING idle_days IS NULL OR idle_days > 60
