SELECT * EXCLUDE (record_id, outcome) FROM customer_upsert
