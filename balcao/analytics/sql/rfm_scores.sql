SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY sale_count) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT customer_id, (DATE '2026-01-11' - max(sale_date))::INT AS recency_days, count(*) AS sale_count,
           sum(revenue)::DECIMAL(18, 2) AS revenue
    FROM accepted_sales
    JOIN silver_customers USING (customer_id)
    WHERE sale_date <= DATE '2026-01-11'
    GROUP BY customer_id
)
