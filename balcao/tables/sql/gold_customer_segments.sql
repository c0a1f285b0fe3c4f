SELECT customer_id, customer_name, state, state_name, region, sale_count, revenue,
       coalesce(avg_ticket, 0)::DECIMAL(18, 2) AS avg_ticket, first_purchase, last_purchase,
       CASE WHEN revenue < 17000 THEN 'REGULAR' WHEN revenue < 22000 THEN 'TOP_TIER' ELSE 'VIP' END AS segment,
       row_number() OVER (ORDER BY revenue DESC, customer_id) AS revenue_rank
FROM gold_customer_sales
JOIN brazilian_states USING (state, region)
