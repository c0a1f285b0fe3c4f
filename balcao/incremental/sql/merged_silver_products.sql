SELECT * EXCLUDE (record_id, outcome) FROM product_upsert
