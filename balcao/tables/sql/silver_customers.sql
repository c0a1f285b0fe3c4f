SELECT * FROM customer_candidates WHERE customer_id IS NOT NULL AND region IS NOT NULL
