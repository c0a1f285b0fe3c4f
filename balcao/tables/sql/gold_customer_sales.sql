SELECT * EXCLUDE (first_purchase, last_purchase),
       (((200 * revenue)::BIGINT + sale_count) // nullif(2 * sale_count, 0) * 0.01)::DECIMAL(18, 2) AS avg_ticket,
       first_purchase, last_purchase
FROM (
    SELECT customer_id, customer_name, state, region, count(sale_id) AS sale_count,
           coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue,
           min(sale_date) AS first_purchase, max(sale_date) AS last_purchase
    FROM silver_customers
    LEFT JOIN accepted_sales USING (customer_id)
    GROUP BY ALL
)
