SELECT customer_id, revenue AS old_revenue, coalesce(total, 0)::DECIMAL(18, 2) AS new_revenue, segment AS old_segment,
       CASE WHEN new_revenue < 17000 THEN 'REGULAR' WHEN new_revenue < 22000 THEN 'TOP_TIER' ELSE 'VIP' END
           AS new_segment,
       if(new_revenue > old_revenue, 'up', 'down') AS direction
FROM gold_customer_segments
LEFT JOIN (SELECT customer_id, sum(revenue) AS total FROM sales_upsert GROUP BY customer_id) USING (customer_id)
WHERE new_segment <> old_segment
