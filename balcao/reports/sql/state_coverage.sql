SELECT place.*, count(customer_id) AS customer_count, count(*) FILTER (sale_count > 0) AS buyer_count,
       count(*) FILTER (segment = 'VIP') AS vip_count, coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue
FROM brazilian_states AS place
LEFT JOIN gold_customer_segments USING (state)
GROUP BY ALL
